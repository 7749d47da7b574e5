"""Replay a mixed feed of direct edits against all tables of a store.

Ids are never reused, so a row exists for a single interval: from its insert (or the start of the feed) to its first
delete. That interval determines which updates apply, so the edits do not need to be processed sequentially.
"""

import sys
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.documents import (
    has_value,
    json_members,
    json_as_type,
    with_parsed_json,
)
from fleetledger.functions.predicates import is_in, is_between
from fleetledger.model import SETTING
from fleetledger.operators import mutations
from fleetledger.operators.edits import ROW_KEY
from fleetledger.operators.results import ValidationResult
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.scale.numbering import assign_next_ids
from fleetledger.sources.folders import materialize
from fleetledger.sources.schemas import (
    DATA_TABLES,
    SCHEMAS,
    editable_columns,
    nullable_columns,
)

SETTINGS_TABLE = "cluster_settings"
OPS_BY_TABLE = {
    **dict.fromkeys(DATA_TABLES, ("insert", "update", "delete")),
    SETTINGS_TABLE: ("upsert", "insert_ignore"),
}
FIELD_TYPES = {
    name: SCHEMAS[table][name]
    for table in OPS_BY_TABLE
    for name in editable_columns(table)
}

# The types whose stored range is narrower than Spark's.
TYPE_RANGES = {
    "timestamp_ntz": (datetime.min, datetime.max),
    "double": (-sys.float_info.max, sys.float_info.max),
}


class ReplayResult(NamedTuple):
    """The updated table, its inserted rows, whether the change is append-only, and the edits that matched no row."""

    table: DataFrame
    inserted: DataFrame
    only_grows: bool
    last_id: int
    rejected: DataFrame


def validate_edits(edits: DataFrame) -> ValidationResult:
    """Deduplicate edits and validate each against its table's schema.

    Accepted edits have one column per field: a single-element array of the provided value, or null if it was omitted.
    """
    parsed = with_parsed_json(edits.distinct(), "body").withColumn(
        "doc", json_members("doc")
    )
    typed = parsed.withColumns(
        {
            name: _extract_typed_value(name, data_type)
            for name, data_type in FIELD_TYPES.items()
        }
    )
    reason = F.when(~is_in("table_name", OPS_BY_TABLE), "unknown_table")
    for table in OPS_BY_TABLE:
        reason = reason.when(F.col("table_name") == table, _rejection_reason(table))
    provided_values = (
        F.when(F.isnotnull(f"doc.{name}"), F.array(name)).alias(name)
        for name in FIELD_TYPES
    )
    validated = materialize(
        typed.select(*edits.columns, *provided_values, reason.alias("reason"))
    )
    rejected = validated.where("reason IS NOT NULL").select(*edits.columns, "reason")
    return ValidationResult(validated.where("reason IS NULL").drop("reason"), rejected)


def replay_rows(
    target: DataFrame, table: str, edits: DataFrame, last_id: int | None = None
) -> ReplayResult:
    """Apply a table's accepted inserts, updates and deletes in ``seq`` order, including edits to newly inserted rows."""
    fields = editable_columns(table)
    records = edits.where("op = 'insert'").selectExpr(
        "seq", "cluster_id", *(f"{name}[0] AS {name}" for name in fields)
    )
    inserted = assign_next_ids(records, "seq", target, last_id)
    all_rows = union_by_name(target, inserted)

    keyed_edits = edits.where("op <> 'insert'").withColumn("id", F.col("row_id"))
    insert_seqs = all_rows.selectExpr(*ROW_KEY, "struct(seq) AS birth")
    joined = materialize(
        lookup(keyed_edits, insert_seqs, ROW_KEY).selectExpr(
            "*", "(birth < struct(seq)) IS TRUE AS born"
        )
    )
    delete_seqs = aggregate_by_key(
        joined.where("born AND op = 'delete'"), ROW_KEY, death="min(seq)"
    )
    flagged = materialize(
        lookup(joined, delete_seqs, ROW_KEY).selectExpr(
            "*", "born AND (seq > death) IS NOT TRUE AS hits"
        )
    )

    updates = flagged.where("hits AND op = 'update'").select("seq", *ROW_KEY, *fields)
    remaining_rows = lookup(
        all_rows.select(target.columns), delete_seqs, ROW_KEY, "left_anti"
    )
    (last_id,) = all_rows.select(
        F.zeroifnull(F.greatest(F.max("id"), F.lit(last_id)))
    ).first()
    return ReplayResult(
        table=mutations.patch_fields(remaining_rows, updates, ROW_KEY).select(
            target.columns
        ),
        inserted=inserted.select(target.columns),
        only_grows=flagged.where("hits").isEmpty(),
        last_id=last_id,
        rejected=flagged.where("NOT hits").selectExpr(
            *SCHEMAS["row_edits"], "'unknown_row' AS reason"
        ),
    )


def replay_settings(settings: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply accepted settings edits. Conditional inserts run first, since upserts override them regardless of order."""

    def select_records(op: str) -> DataFrame:
        return edits.where(F.col("op") == op).selectExpr(
            "seq", "cluster_id", "name[0] AS name", "value[0] AS value"
        )

    seeded = mutations.insert_if_absent(
        settings, select_records("insert_ignore"), SETTING
    )
    return mutations.upsert(seeded, select_records("upsert"), SETTING).select(
        settings.columns
    )


def _extract_typed_value(name: str, data_type: str) -> Column:
    value = json_as_type(data_type, f"doc.{name}")
    return (
        F.when(is_between(value, *TYPE_RANGES[data_type]), value)
        if data_type in TYPE_RANGES
        else value
    )


def _rejection_reason(table: str) -> Column:
    """Return the reason an edit to this table is invalid regardless of its target row, or null if it is valid."""
    reason = F.when(~is_in("op", OPS_BY_TABLE[table]), "unknown_op").when(
        F.isnull("doc"), "bad_json"
    )
    reason = reason.when(F.col("op") == "delete", None)
    for name in editable_columns(table):
        field = f"doc.{name}"
        needs_value = (
            has_value(field)
            if name in nullable_columns(table)
            else F.isnotnull(field) | F.expr("op <> 'update'")
        )
        reason = reason.when(needs_value & F.isnull(name), f"bad_{name}")
    return reason
