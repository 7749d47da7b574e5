"""Schema version audits and migration of older dumps to the current schema."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.fields import version_number
from fleetledger.functions.times import from_epoch_millis
from fleetledger.model import CLUSTER, SCHEMA_VERSION, SETTING, VERSION_SETTING
from fleetledger.operators import dumps, mutations
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.sources.folders import materialize

# A step takes decoded lines and a SQL predicate matching the lines that still need it.
Step = Callable[[DataFrame, str], DataFrame]

IS_JOB_ROW_SQL = "table_name IN ('jobs', 'job_history')"


class UpgradeResult(NamedTuple):
    """Decoded lines in the current schema, unparseable lines, skipped clusters and updated settings."""

    lines: DataFrame
    unreadable: DataFrame
    skipped: DataFrame
    settings: DataFrame


def audit_versions(
    settings: DataFrame, *tables: DataFrame, expected: int = SCHEMA_VERSION
) -> DataFrame:
    """Compare the stored version of every cluster found in ``settings`` or ``tables`` with the expected one."""
    versions = settings.withColumn(
        "value", F.when(F.col("name") == VERSION_SETTING, F.col("value"))
    )
    cluster_refs = union_by_name(
        versions, *(table.selectExpr(*CLUSTER).distinct() for table in tables)
    )
    clusters = aggregate_by_key(cluster_refs, CLUSTER, stored_value="max(value)")
    with_version = clusters.withColumn(
        "db_version", F.nvl2("stored_value", version_number("stored_value"), F.lit(-1))
    )
    return with_version.selectExpr(
        "*",
        f"""CASE WHEN stored_value IS NULL THEN 'missing'
                 WHEN db_version IS NULL THEN 'unreadable'
                 WHEN db_version < {expected:d} THEN 'behind'
                 WHEN db_version > {expected:d} THEN 'ahead'
                 ELSE 'current' END AS verdict""",
        f"IF(db_version < {expected:d}, {expected:d} - greatest(db_version, 0), 0) AS pending_steps",
        "verdict = 'current' AS may_start",
    )


def _default_enabled(lines: DataFrame, due: str) -> DataFrame:
    return lines.withColumn(
        "enabled",
        F.expr(f"IF({due} AND {IS_JOB_ROW_SQL}, zeroifnull(enabled), enabled)"),
    )


def _discard_messages(lines: DataFrame, due: str) -> DataFrame:
    return lines.where(f"NOT ({due} AND table_name = 'messages')")


def _add_pid(lines: DataFrame, due: str) -> DataFrame:
    return lines.withColumn("pid", F.expr(f"IF({due}, NULL, pid)"))


# Versions that require a data migration. 11 and 14 each added a required message timestamp that cannot be backfilled.
# 14 also dropped workers.lstatus_ts, which needs no step because it is never read.
UPGRADE_STEPS: Mapping[int, Step] = {
    4: _default_enabled,
    11: _discard_messages,
    14: _discard_messages,
    15: _add_pid,
}


def upgrade(
    dump_lines: DataFrame,
    settings: DataFrame,
    steps: Mapping[int, Step] = UPGRADE_STEPS,
    to_version: int = SCHEMA_VERSION,
) -> UpgradeResult:
    """Migrate each cluster's lines from its stored version (0 if missing) to ``to_version``.

    Clusters with an unparseable or newer version are skipped. All steps are row-wise and run in a single pass.
    """
    clusters = dump_lines.selectExpr(*CLUSTER).distinct()
    audit = materialize(
        audit_versions(
            lookup(settings, clusters, CLUSTER, "left_semi"),
            clusters,
            expected=to_version,
        )
    )
    is_unsupported = "verdict IN ('unreadable', 'ahead')"
    versions = audit.where(f"NOT {is_unsupported}").selectExpr(
        *CLUSTER, "greatest(db_version, 0) AS from_version"
    )
    decoded = dumps.decode(lookup(dump_lines, versions, CLUSTER, "inner"))
    validated = decoded.withColumn("reason", dumps.parse_error_reason()).drop("doc")
    # Partition by table so that each is read once. Keep the raw text only for lines that will be reported.
    staging_columns = {
        "given_table": F.col("table_name"),
        "table_name": F.expr("nvl2(reason, 'unreadable', table_name)"),
        "body": F.expr("IF(reason IS NULL AND unfit = '', NULL, body)"),
    }
    decoded = materialize(
        validated.withColumns(staging_columns), partition_by=["table_name"]
    )
    unreadable = decoded.where("table_name = 'unreadable'").withColumn(
        "table_name", F.col("given_table")
    )

    lines = decoded.where("table_name <> 'unreadable'").drop("reason", "given_table")
    for version in sorted(version for version in steps if version <= to_version):
        lines = steps[version](lines, f"from_version < {version:d}")
    version_updates = versions.selectExpr(
        *CLUSTER,
        f"'{VERSION_SETTING}' AS name",
        f"'{to_version:d}' AS value",
        "0 AS seq",
    )
    return UpgradeResult(
        lines,
        unreadable=unreadable.selectExpr(*dump_lines.columns, "reason"),
        skipped=audit.where(is_unsupported).selectExpr(
            *CLUSTER, "stored_value", "verdict"
        ),
        settings=mutations.upsert(settings, version_updates, SETTING).drop("effect"),
    )


def project_upgrade_summary(lines: DataFrame) -> DataFrame:
    """Project upgraded lines from all tables to a common schema: subject, timestamp and the migrated fields."""
    millis_sql = """
        CASE WHEN table_name IN ('workers', 'jobs') THEN last_ping
             WHEN table_name = 'messages' THEN created
             ELSE ts END"""
    return lines.withColumn("ts", from_epoch_millis(millis_sql)).selectExpr(
        "line_id",
        "cluster_id",
        "table_name",
        "from_version",
        "id AS row_id",
        f"CASE WHEN {IS_JOB_ROW_SQL} THEN uuid WHEN table_name = 'messages' THEN worker ELSE name END AS subject",
        "ts",
        f"IF({IS_JOB_ROW_SQL}, enabled <> 0, NULL) AS enabled",
        f"IF({IS_JOB_ROW_SQL}, pid, NULL) AS pid",
    )
