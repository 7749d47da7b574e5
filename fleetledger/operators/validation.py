"""Checks for constraints that a relational database enforces on write but Parquet does not."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.model import JOB_OPS, MAX_LENGTHS
from fleetledger.operators.configs import can_register, with_config
from fleetledger.operators.results import ValidationResult
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.sources.folders import materialize


def too_long(columns: Collection[str]) -> Column:
    """Return a predicate that is true if any of the columns exceeds its limit in ``MAX_LENGTHS``."""
    return F.expr(
        f"coalesce({' OR '.join(_build_length_checks(columns).values())}, false)"
    )


def explode_failed_checks(rows: DataFrame, **checks: str) -> DataFrame:
    """Return one row per input row and matching failure condition, with the check's name as ``problem``."""
    failures_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return rows.selectExpr(
        "*", f"explode(array_compact(array({failures_sql}))) AS problem"
    )


def flag_duplicates(rows: DataFrame, key: Sequence[str], flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` that is true if another row has the same non-null key."""
    duplicate_keys = aggregate_by_key(rows, key, **{flag_column: "count(*) > 1"}).where(
        flag_column
    )
    return lookup(rows, duplicate_keys, key).withColumn(
        flag_column, F.expr(f"{flag_column} IS NOT NULL")
    )


def find_constraint_violations(
    rows: DataFrame, required_columns: Collection[str], key: Sequence[str]
) -> DataFrame:
    """Return one row per constraint violation: ``<column>_missing``, ``<column>_too_long`` or ``duplicate_key``."""
    null_checks = {
        f"{column}_missing": f"{column} IS NULL" for column in required_columns
    }
    checks = {
        **null_checks,
        **_build_length_checks(rows.columns),
        "duplicate_key": "_repeated",
    }
    return explode_failed_checks(
        flag_duplicates(materialize(rows), key, "_repeated"), **checks
    ).drop("_repeated")


def validate_job_requests(requests: DataFrame) -> ValidationResult:
    """Deduplicate job requests and split them into accepted and rejected. Does not check that the job exists."""
    is_missing_argument = """
        CASE op WHEN 'register' THEN config IS NULL
                WHEN 'set_status' THEN status IS NULL
                WHEN 'assign' THEN coalesce(worker, '') = '' END"""
    reason = (
        F.when(F.expr(f"op NOT IN {JOB_OPS}"), "unknown_op")
        .when(F.expr(is_missing_argument), "missing_argument")
        .when(too_long(requests.columns), "too_long")
        .when(F.expr("op = 'register'") & ~can_register("doc"), "bad_config")
    )
    validated = materialize(
        with_config(requests.distinct()).withColumn("reason", reason).drop("doc")
    )
    return ValidationResult(
        validated.where("reason IS NULL").drop("reason"),
        validated.where("reason IS NOT NULL"),
    )


def _build_length_checks(columns: Collection[str]) -> dict[str, str]:
    return {
        f"{name}_too_long": f"length({name}) > {limit}"
        for name, limit in MAX_LENGTHS.items()
        if name in columns
    }
