"""Generic insert, update, upsert and delete operations. Each returns the updated table."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import Expression, as_column
from fleetledger.functions.predicates import literal
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.scale.numbering import assign_next_ids


def insert_rows(
    table: DataFrame, records: DataFrame, last_id: int | None = None
) -> DataFrame:
    """Append records by column name, assigning auto-increment ids in ``seq`` order. Missing columns are null.

    Pass ``last_id`` if rows have been deleted, so that their ids are not reused.
    """
    return union_by_name(
        table, assign_next_ids(records, "seq", table, last_id).drop("seq")
    )


def update_where(
    table: DataFrame, condition: Expression, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to Python values or column expressions where the condition is true, and add the flag ``matched``.

    The condition and the new values are all evaluated against the original row.
    """
    flagged = table.withColumn(
        "matched", F.coalesce(as_column(condition), F.lit(False))
    )
    is_matched = F.col("matched")
    return flagged.withColumns(
        {
            name: F.when(is_matched, literal(value)).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def delete_where(table: DataFrame, condition: Expression) -> DataFrame:
    """Delete the rows where the condition is true. Rows where it evaluates to null are kept."""
    if condition is None:
        raise ValueError("a delete needs a condition; pass 'true' to remove every row")
    return table.where(~F.coalesce(as_column(condition), F.lit(False)))


def patch(
    table: DataFrame, changes: DataFrame, key: Sequence[str], **count_conditions: str
) -> DataFrame:
    """Update each row from the latest change for its key, and count the key's changes as ``n_requests``.

    ``changes`` has ``seq``, the key and the columns to set. Nulls overwrite existing values, and unmatched keys are
    ignored. Each entry in ``count_conditions`` adds a column counting the changes that meet its condition.
    """
    value_columns = _payload(changes, key)
    counts = {
        name: f"count_if({condition})"
        for name, condition in {"n_requests": "true", **count_conditions}.items()
    }
    latest_changes = aggregate_by_key(
        changes, key, _new=f"max_by(struct({', '.join(value_columns)}), seq)", **counts
    )
    values = {
        name: F.expr(f"nvl2(_new, _new.{name}, {name})") for name in value_columns
    }
    return (
        lookup(table.drop(*counts), latest_changes, key)
        .withColumns(values)
        .drop("_new")
        .fillna(0, list(counts))
    )


def patch_fields(table: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply partial updates, taking each column from the latest change that sets it. ``n_applied`` counts the changes.

    ``changes`` has ``seq``, the key and, per column, a single-element array with the new value, or null for no change.
    """
    value_columns = _payload(changes, key)
    latest_values = {
        f"_new_{name}": f"max_by({name}, nvl2({name}, seq, NULL))"
        for name in value_columns
    }
    values = {
        name: F.expr(f"nvl2(_new_{name}, _new_{name}[0], {name})")
        for name in value_columns
    }
    joined = lookup(
        table.drop("n_applied"),
        aggregate_by_key(changes, key, **latest_values, n_applied="count(*)"),
        key,
    )
    return joined.withColumns(
        {**values, "n_applied": F.expr("zeroifnull(n_applied)")}
    ).drop(*latest_values)


def upsert(
    table: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    insert_only: Collection[str] = (),
    last_id: int | None = None,
) -> DataFrame:
    """Update existing keys from their latest change and insert new keys. ``effect`` is inserted, updated or kept.

    The ``insert_only`` columns are set on new rows only, from their key's first change. If the table has an ``id``
    column and the changes do not, new rows get ids in arrival order, above both the existing ids and ``last_id``.
    """
    update_columns = [
        name for name in _payload(changes, key) if name not in insert_only
    ]
    changes_by_key = aggregate_by_key(
        changes,
        key,
        _new=f"max_by(struct({', '.join(update_columns)}), seq)",
        _first=f"min_by(struct({', '.join(['seq', *insert_only])}), seq)",
    )
    values = {
        name: F.expr(f"nvl2(_new, _new.{name}, {name})") for name in update_columns
    }
    existing = lookup(table, changes_by_key, key).withColumns(
        {**values, "effect": F.expr("nvl2(_new, 'updated', 'kept')")}
    )
    unmatched = changes_by_key.join(
        table.selectExpr(*key).distinct(), list(key), "left_anti"
    )
    inserted = unmatched.selectExpr(*key, "_new.*", "_first.*", "'inserted' AS effect")
    if "id" in table.columns and "id" not in changes.columns:
        inserted = assign_next_ids(inserted, "seq", table, last_id)
    return union_by_name(existing.drop("_new", "_first"), inserted.drop("seq"))


def insert_if_absent(
    table: DataFrame, records: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert the first record for each key not already in the table. The table's keys must be unique.

    Adds an ``inserted`` flag and ``n_ignored``, the number of records skipped for the key.
    """
    value_columns = _payload(records, key)
    first_records = aggregate_by_key(
        records,
        key,
        _new=f"min_by(struct({', '.join(value_columns)}), seq)",
        _offers="count(*)",
    )
    merged = table.selectExpr("*", "true AS _stored").join(
        first_records, list(key), "full"
    )
    values = {
        name: F.expr(f"nvl2(_stored, {name}, _new.{name})") for name in value_columns
    }
    metadata_columns = {
        "inserted": F.expr("_stored IS NULL"),
        "n_ignored": F.expr("zeroifnull(_offers) - nvl2(_stored, 0, 1)"),
    }
    return merged.withColumns({**values, **metadata_columns}).drop(
        "_stored", "_new", "_offers"
    )


def _payload(changes: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in changes.columns if name != "seq" and name not in key]
