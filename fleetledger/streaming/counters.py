"""Exact counts per cluster and time window. Each micro-batch updates the windows its rows fall into, however late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.times import MINUTE, floor_timestamp, interval_lit
from fleetledger.model import CLUSTER
from fleetledger.scale.keyed import union_by_name, aggregate_by_key
from fleetledger.session import run_in_parallel
from fleetledger.sources.folders import materialize
from fleetledger.sources.store import Source, Store
from fleetledger.streaming.batches import MicroBatchRunner
from fleetledger.streaming.tables import SortedTable

WINDOW = ("cluster_id", "window_start")
WINDOW_COLUMNS = "cluster_id bigint, window_start timestamp_ntz"


def stream_heartbeat_rates(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain per-minute counts of heartbeats, polls and active workers for each cluster."""
    store = Store(spark, source)
    runner = MicroBatchRunner(store, target, "stream_heartbeat_rates")
    rates = _SlidingWindowCounts(
        runner,
        "rates",
        "worker",
        "n_workers",
        minutes=1,
        n_beats="true",
        n_polls="kind = 'poll'",
    )
    runner.catch_up(store.stream("heartbeats", files_per_batch), rates.add)
    return rates.totals.read()


def stream_error_bursts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    minutes: int = 5,
    min_jobs: int = 3,
) -> DataFrame:
    """Maintain a table of the sliding windows in which at least ``min_jobs`` jobs in one cluster reported errors."""
    store = Store(spark, source)
    runner = MicroBatchRunner(
        store, target, "stream_error_bursts", minutes=minutes, min_jobs=min_jobs
    )
    error_counts = _SlidingWindowCounts(
        runner, "error_counts", "uuid", "n_jobs", minutes, n_reports="true"
    )
    schema = f"{WINDOW_COLUMNS}, n_jobs bigint, n_reports bigint"
    bursts = SortedTable(runner, "bursts", schema, "window_start", CLUSTER)

    def process_batch(batch: DataFrame) -> None:
        bursts.revise(
            *(
                totals.where(F.col("n_jobs") >= min_jobs)
                for totals in error_counts.add(batch)
            )
        )

    error_reports = store.stream("job_requests", files_per_batch).where(
        "op = 'set_status' AND status = 'error'"
    )
    runner.catch_up(
        error_reports.selectExpr("seq", "cluster_id", "ts", "uuid"), process_batch
    )
    return bursts.read()


class _SlidingWindowCounts:
    """Incremental counts over windows of length ``minutes`` that slide by one minute.

    Each entry in ``conditions`` counts the rows matching its SQL predicate, and ``distinct_alias`` counts the distinct
    values of ``distinct_col``. Rows are never recounted: besides the totals, the only state is the seqs already seen
    and each window's distinct values.
    """

    def __init__(
        self,
        runner: MicroBatchRunner,
        name: str,
        distinct_col: str,
        distinct_alias: str,
        minutes: int,
        **conditions: str,
    ):
        self.member = distinct_col
        self.n_members = distinct_alias
        self.minutes = minutes
        self.tallies = conditions
        counts_ddl = ", ".join(
            f"{column} bigint" for column in (*conditions, distinct_alias)
        )
        self.totals = SortedTable(
            runner, name, f"{WINDOW_COLUMNS}, {counts_ddl}", "window_start", CLUSTER
        )
        schema = f"{WINDOW_COLUMNS}, {distinct_col} string"
        self.members = SortedTable(
            runner, "counted_members", schema, "window_start", (*CLUSTER, distinct_col)
        )
        self.seen = SortedTable(runner, "counted_rows", "seq bigint")

    def add(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add a micro-batch to the counts. Return the old and new totals of the windows it may affect."""
        new_rows = materialize(self.seen.unseen(batch).distinct())
        exploded = new_rows.selectExpr(
            "*", f"explode(sequence(0, {self.minutes - 1:d})) AS minutes_back"
        )
        windowed = exploded.withColumn(
            "window_start",
            floor_timestamp("ts", MINUTE)
            - interval_lit(MINUTE) * F.col("minutes_back"),
        )
        key = [*WINDOW, self.member]
        count_exprs = {
            name: f"count_if({condition})" for name, condition in self.tallies.items()
        }
        member_counts = materialize(aggregate_by_key(windowed, key, **count_exprs))
        old_totals, new_members, _ = run_in_parallel(
            batch.sparkSession,
            lambda: materialize(
                self.totals.near(member_counts, "window_start", "window_start")
            ),
            lambda: materialize(
                self.members.unseen(member_counts.select(key)).withColumn(
                    self.n_members, F.lit(1)
                )
            ),
            lambda: self.seen.append(new_rows),
        )
        sum_exprs = {name: f"sum({name})" for name in (*self.tallies, self.n_members)}
        new_totals = materialize(
            aggregate_by_key(
                union_by_name(old_totals, member_counts, new_members),
                WINDOW,
                **sum_exprs,
            )
        )
        run_in_parallel(
            batch.sparkSession,
            lambda: self.members.append(new_members),
            lambda: self.totals.revise(old_totals, new_totals),
        )
        return old_totals, new_totals
