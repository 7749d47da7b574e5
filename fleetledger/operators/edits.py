"""Parse an administrator's direct edits into typed rows. Each edit is a JSON object of only the fields being set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.documents import (
    has_field,
    has_value,
    json_as_type,
    with_parsed_json,
)
from fleetledger.operators.results import ValidationResult
from fleetledger.scale.keyed import flag_members
from fleetledger.sources.folders import materialize
from fleetledger.sources.schemas import SCHEMAS

ROW_KEY = ("cluster_id", "id")


def read_records(
    edits: DataFrame,
    table: str,
    op: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> ValidationResult:
    """Parse full records for ``table``. Required fields must match the schema; mistyped optional fields become null."""
    reason = F.when(F.isnull("doc"), "bad_json")
    for name in required:
        reason = reason.when(F.isnull(name), f"bad_{name}")
    parsed = _parse_edits(edits, table, op, [*required, *optional]).withColumn(
        "reason", reason
    )
    return _split_by_validity(parsed.drop("doc"), ["cluster_id", *required, *optional])


def read_patches(
    edits: DataFrame,
    table: str,
    target: DataFrame,
    fields: Sequence[str],
    nullable: Sequence[str] = (),
) -> ValidationResult:
    """Parse partial updates to ``target``, keyed by id, for :func:`~fleetledger.operators.mutations.patch_fields`.

    The entire edit is rejected if any provided field has the wrong type, or is null but not listed in ``nullable``.
    """
    reason = F.when(F.isnull("doc"), "bad_json")
    for name in fields:
        needs_value = (
            has_value("doc", name) if name in nullable else has_field("doc", name)
        )
        reason = reason.when(needs_value & F.isnull(name), f"bad_{name}")
    provided_values = {
        name: F.when(has_field("doc", name), F.array(name)) for name in fields
    }
    parsed = _parse_edits(edits, table, "update", fields).withColumns(
        {**provided_values, "reason": reason, "id": F.col("row_id")}
    )
    flagged = flag_members(parsed.drop("doc"), target, ROW_KEY, "found")
    validated = flagged.withColumn(
        "reason", F.expr("coalesce(reason, IF(found, NULL, 'unknown_row'))")
    )
    return _split_by_validity(validated, [*ROW_KEY, *fields])


def _parse_edits(
    edits: DataFrame, table: str, op: str, fields: Sequence[str]
) -> DataFrame:
    matching_edits = edits.where(
        (F.col("table_name") == table) & (F.col("op") == op)
    ).distinct()
    values = {name: json_as_type(SCHEMAS[table][name], "doc", name) for name in fields}
    return with_parsed_json(matching_edits, "body").withColumns(values)


def _split_by_validity(
    validated: DataFrame, columns: Sequence[str]
) -> ValidationResult:
    validated = materialize(validated)
    return ValidationResult(
        validated.where("reason IS NULL").selectExpr("seq", *columns),
        validated.where("reason IS NOT NULL").selectExpr(
            *SCHEMAS["row_edits"], "reason"
        ),
    )
