"""Column helpers that let operators process a corpus without colliding with its other column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name. The struct is computed once per row."""
    flattened = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in docs.select(flattened).columns}
    return docs.select(
        *(
            _quote_identifier(name)
            for name in docs.columns
            if name.lower() not in field_names
        ),
        flattened,
    )


def pack_row() -> Column:
    """Pack all columns into a single ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Undo :func:`pack_row` and append ``extra_columns``, replacing any original columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names), *extra_columns
    )


def alias_columns_by_position(docs: DataFrame) -> list[Column]:
    """Alias each column by its position. Unlike struct fields, these columns can be pruned through any query plan."""
    return [
        F.col(_quote_identifier(name)).alias(f"given_{i}")
        for i, name in enumerate(docs.columns)
    ]


def restore_column_names(docs: DataFrame, *extra_columns: str) -> list[Column | str]:
    """Undo :func:`alias_columns_by_position` and append ``extra_columns``, replacing any of the same name."""
    retained_columns = (
        (i, name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in extra_columns
    )
    return [
        *(F.col(f"given_{i}").alias(name) for i, name in retained_columns),
        *extra_columns,
    ]


def row_key() -> Column:
    """Return a composite join key of document id and text hash, usable even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def deterministic_uniform(*keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) based only on the keys, so it is stable across retries and reruns."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
