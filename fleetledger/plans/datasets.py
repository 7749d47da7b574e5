"""Dataset-level jobs: loading dumps, upgrading schemas, archiving and purging retired clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.model import CLUSTER, SCHEMA_VERSION
from fleetledger.operators import dumps, upgrades, validation
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.sources.archive import HistoryArchive
from fleetledger.sources.folders import Folder, scratch_folder
from fleetledger.sources.schemas import DATA_TABLES
from fleetledger.sources.sink import TableSink
from fleetledger.sources.store import Source, Store

# Two loads that overlap by 36 hours, mimicking consecutive incremental exports.
ARCHIVE_LOADS = (
    "ts < TIMESTAMP_NTZ '2025-02-15 12:00:00'",
    "ts >= TIMESTAMP_NTZ '2025-02-14 00:00:00'",
)


class VersionMismatch(RuntimeError):
    """Raised when clusters do not have the expected schema version. ``mismatches`` lists all affected clusters."""

    def __init__(self, mismatches: DataFrame):
        super().__init__(
            f"{mismatches.count()} clusters do not have the expected schema version"
        )
        self.mismatches = mismatches


def load_dumps(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the dump lines of archived clusters into typed tables, quarantining those that violate a constraint.

    Loaded lines with an optional value that does not fit its column type, such as a quoted pid, also go to ``altered``.
    """
    store = Store(spark, source)
    dump_lines = store.read("dump_lines")
    validated = dumps.validate_lines(dump_lines)
    loaded = validated.where("outcome = 'loaded'")
    tables = {table: dumps.to_typed_table(loaded, table) for table in DATA_TABLES}
    rejected = validated.where("outcome <> 'loaded'").selectExpr(
        *dump_lines.columns, "outcome AS reason"
    )
    store.output(target, "load_dumps").write(
        **tables, rejected=rejected, altered=dumps.find_coerced_lines(loaded)
    )
    row_id = "IF(outcome IN ('loaded', 'duplicate_id'), id, NULL) AS row_id"
    return validated.selectExpr(
        "line_id", "cluster_id", "table_name", "outcome", row_id
    )


def validate_rows(
    spark: SparkSession, source: Source, table: str = "jobs"
) -> DataFrame:
    """List all constraint violations for each dumped row of ``table``, not just the first, so it can be repaired."""
    dump_lines = (
        Store(spark, source).read("dump_lines").where(F.col("table_name") == table)
    )
    rows = dumps.to_typed_table(
        dumps.decode(dump_lines).where("doc IS NOT NULL"), table, "line_id"
    )
    violations = validation.find_constraint_violations(
        rows, dumps.REQUIRED_FIELDS[table], ["cluster_id", "id"]
    )
    return violations.selectExpr("line_id", "cluster_id", "id AS row_id", "problem")


def audit_versions(
    spark: SparkSession,
    source: Source,
    expected: int = SCHEMA_VERSION,
    strict: bool = False,
) -> DataFrame:
    """Compare every cluster's stored schema version with the expected one, without modifying any data.

    With ``strict``, raise :class:`VersionMismatch` if any cluster is not at the expected version.
    """
    store = Store(spark, source)
    tables = map(store.read, ("workers", "jobs", "dump_lines"))
    audit = upgrades.audit_versions(
        store.read("cluster_settings"), *tables, expected=expected
    )
    if strict and not (mismatches := audit.where("NOT may_start")).isEmpty():
        raise VersionMismatch(mismatches)
    return audit


def upgrade_dataset(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate every archived cluster's rows to the current schema version, and record that version.

    Rows are written both to the five typed tables and as dump lines, so the target is itself an archive that can be
    upgraded again. Clusters with a newer or unparseable version are listed in ``skipped_clusters`` and not copied.
    Lines with a value that does not fit its column type are also written unmodified to ``altered``.
    """
    store = Store(spark, source)
    upgraded = upgrades.upgrade(
        store.read("dump_lines"), store.read("cluster_settings")
    )
    output = store.output(target, "upgrade_dataset")
    output.write(
        **{table: dumps.to_typed_table(upgraded.lines, table) for table in DATA_TABLES},
        dump_lines=dumps.encode(upgraded.lines),
        rejected=upgraded.unreadable,
        altered=dumps.find_coerced_lines(upgraded.lines),
        skipped_clusters=upgraded.skipped,
    )
    # Write the versions last so that no cluster is marked current before its rows are written.
    output.write(cluster_settings=upgraded.settings)
    return upgrades.project_upgrade_summary(upgraded.lines)


def archive_job_history(
    spark: SparkSession,
    source: Source,
    archive: str | None = None,
    loads: Sequence[str] = ARCHIVE_LOADS,
) -> DataFrame:
    """Load job history into a day-partitioned archive, one load per condition, and summarize it by day and cluster."""
    history = Store(spark, source).read("job_history")
    history_archive = HistoryArchive(
        Folder(spark, archive) if archive else scratch_folder(spark, "job_archive"),
        "job_history",
    )
    for condition in loads:
        history_archive.load(history.where(condition))
    return aggregate_by_key(
        history_archive.read(),
        ["log_day", "cluster_id"],
        n_rows="count(*)",
        n_jobs="count(DISTINCT uuid)",
        n_errors="count(error)",
        min_id="min(id)",
        max_id="max(id)",
    )


def clear_clusters(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Purge the coordination data of retired clusters, keep their settings, and return row counts before and after."""
    store = Store(spark, source)
    settings = store.read("cluster_settings")
    tables = {table: store.read(table) for table in DATA_TABLES}
    retired = settings.where("name = 'retired' AND value = '1'").selectExpr(*CLUSTER)
    filtered_tables = {
        table: lookup(df, retired, CLUSTER, "left_anti") for table, df in tables.items()
    }
    output = store.output(target, "clear_clusters")
    output.write_thinned(**filtered_tables, cluster_settings=settings)
    tagged_rows = union_by_name(
        *(
            tables[table].selectExpr(
                f"'{table}' AS table_name", *CLUSTER, "1 AS before"
            )
            for table in DATA_TABLES
        ),
        *(
            output.read(table).selectExpr(
                f"'{table}' AS table_name", *CLUSTER, "1 AS after"
            )
            for table in DATA_TABLES
        ),
    )
    return aggregate_by_key(
        tagged_rows,
        ["table_name", *CLUSTER],
        rows_before="count(before)",
        rows_after="count(after)",
    )


def table_sink(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "messages",
    key: Sequence[str] = (),
) -> DataFrame:
    """Append a table's new rows to the same table in another store, and return the full target table.

    The target is append-only and can be loaded from any number of sources. Loads are incremental: only new source
    files are read. Rows are deduplicated on ``key``, which defaults to the table's primary key. A row that conflicts
    with the stored one is written to ``rejected_<table>``.
    """
    sink = TableSink(
        Folder(spark, target) if target else scratch_folder(spark, "table_sink"),
        table,
        key,
    )
    sink.load(Store(spark, source))
    return sink.read()
