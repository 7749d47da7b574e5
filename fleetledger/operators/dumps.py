"""Text dumps of archived clusters: one JSON object per row, with timestamps in epoch milliseconds."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.documents import (
    has_value,
    json_flag,
    json_members,
    json_as_type,
    to_json_string,
    with_parsed_json,
)
from fleetledger.functions.predicates import is_in
from fleetledger.functions.times import EPOCH_MILLIS_RANGE, from_epoch_millis
from fleetledger.operators.validation import too_long
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.sources.folders import materialize
from fleetledger.sources.schemas import DATA_TABLES, SCHEMAS

# Non-nullable fields that are present in every schema version of each table.
REQUIRED_FIELDS = {
    "workers": ("id", "name", "status", "lstatus", "last_ping"),
    "jobs": ("id", "uuid", "config", "status", "weight", "last_ping"),
    "messages": ("id", "worker", "cmd", "content"),
    "worker_history": ("id", "name", "status", "lstatus", "ts"),
    "job_history": ("id", "uuid", "status", "weight", "ts"),
}

# Every field that a dumped row can have in the current schema, mapped to the type it is parsed as.
DUMP_FIELDS = {
    name: "bigint" if data_type == "timestamp_ntz" else data_type
    for table in DATA_TABLES
    for name, data_type in SCHEMAS[table].items()
    if name != "cluster_id"
}


def decode(dump_lines: DataFrame) -> DataFrame:
    """Deduplicate dump lines and parse each into a ``doc`` map and one typed column per field.

    Missing or mistyped fields are null. ``unfit`` lists the fields of the line's table whose values failed to cast.
    """
    fields = {
        name: json_as_type(data_type, f"doc.{name}")
        for name, data_type in DUMP_FIELDS.items()
    }
    lines = (
        with_parsed_json(dump_lines.distinct(), "body")
        .withColumn("doc", json_members("doc"))
        .withColumns(fields)
    )
    # Early schema versions stored enabled as a boolean.
    enabled = F.coalesce("enabled", json_flag("doc.enabled").cast("tinyint"))
    return lines.withColumns(
        {
            "enabled": enabled,
            "unfit": F.concat_ws(",", *map(_name_if_cast_failed, DUMP_FIELDS)),
        }
    )


def find_coerced_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines in which a value was coerced to null (or to 1 for ``enabled``), with the reason."""
    return lines.where("unfit <> ''").selectExpr(
        *SCHEMAS["dump_lines"], "'unfit:' || unfit AS reason"
    )


def encode(lines: DataFrame) -> DataFrame:
    """Serialize decoded lines back to dump lines using the current schema."""

    def serialize_body(table: str) -> Column:
        fields = ", ".join(name for name in SCHEMAS[table] if name in DUMP_FIELDS)
        return F.when(
            F.col("table_name") == table,
            to_json_string(f"struct({fields})", keep_nulls=True),
        )

    return lines.withColumn(
        "body", F.coalesce(*map(serialize_body, DATA_TABLES))
    ).selectExpr(*SCHEMAS["dump_lines"])


def to_typed_table(lines: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Return one table's decoded lines in its declared schema, followed by ``extra_columns``."""
    timestamps = {
        name: from_epoch_millis(name)
        for name, data_type in SCHEMAS[table].items()
        if data_type == "timestamp_ntz"
    }
    return (
        lines.where(F.col("table_name") == table)
        .withColumns(timestamps)
        .selectExpr(*SCHEMAS[table], *extra_columns)
    )


def parse_error_reason() -> Column:
    """Return ``unknown_table`` or ``bad_json`` for a decoded line that could not be parsed as a row, otherwise null."""
    return F.when(~is_in("table_name", DATA_TABLES), "unknown_table").when(
        F.isnull("doc"), "bad_json"
    )


def validate_lines(dump_lines: DataFrame) -> DataFrame:
    """Decode the lines and add an ``outcome`` column: ``loaded``, or the first constraint that the line violates.

    A required timestamp outside the years 1 to 9999 counts as a ``bad_type``.
    """
    required = sorted({name for names in REQUIRED_FIELDS.values() for name in names})
    lines = decode(dump_lines).withColumns(
        {f"has_{name}": has_value(f"doc.{name}") for name in required}
    )
    reason = (
        parse_error_reason()
        .when(_any_required_field("NOT has_{}".format), "missing")
        .when(_any_required_field(_invalid_value_sql), "bad_type")
        .when(too_long(DUMP_FIELDS), "too_long")
    )
    validated = materialize(
        lines.select(*dump_lines.columns, *DUMP_FIELDS, "unfit", reason.alias("fault"))
    )
    row_key = ["cluster_id", "table_name", "id"]
    duplicates = aggregate_by_key(
        validated.where("fault IS NULL"),
        row_key,
        first_line="min(line_id)",
        n="count(*)",
    ).where("n > 1")
    outcome = (
        "coalesce(fault, IF(line_id > first_line, 'duplicate_id', 'loaded')) AS outcome"
    )
    return materialize(
        lookup(validated, duplicates, row_key).selectExpr(
            "* EXCEPT (fault, first_line, n)", outcome
        )
    )


def _name_if_cast_failed(name: str) -> Column:
    tables = [table for table in DATA_TABLES if name in SCHEMAS[table]]
    typed_value = (
        from_epoch_millis(name)
        if SCHEMAS[tables[0]][name] == "timestamp_ntz"
        else F.col(name)
    )
    cast_failed = (
        F.isnull(typed_value) & is_in("table_name", tables) & has_value(f"doc.{name}")
    )
    return F.when(
        (
            cast_failed & F.expr("schema_of_variant(doc.enabled) <> 'BOOLEAN'")
            if name == "enabled"
            else cast_failed
        ),
        name,
    )


def _invalid_value_sql(name: str) -> str:
    min_millis, max_millis = EPOCH_MILLIS_RANGE
    return (
        f"({name} BETWEEN {min_millis} AND {max_millis}) IS NOT TRUE"
        if name in ("ts", "last_ping")
        else f"{name} IS NULL"
    )


def _any_required_field(predicate: Callable[[str], str]) -> Column:
    cases = (
        f"WHEN '{table}' THEN {' OR '.join(map(predicate, names))}"
        for table, names in REQUIRED_FIELDS.items()
    )
    return F.expr(f"CASE table_name {' '.join(cases)} END")
