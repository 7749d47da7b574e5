"""Incrementally update the entire store from its three call feeds."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetledger.model import CALL_FEEDS, HOST, JOB, WORKER
from fleetledger.operators import journals, messages
from fleetledger.operators.results import ChangeResult
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.session import run_in_parallel
from fleetledger.sources.folders import materialize
from fleetledger.sources.schemas import DATA_TABLES, ddl
from fleetledger.sources.store import Source, Store
from fleetledger.streaming.batches import MicroBatchRunner
from fleetledger.streaming.layers import AppendedRows, Registry
from fleetledger.streaming.tables import SortedTable


def stream_live_store(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream worker requests, job requests and sends into the registries, the history tables and the queue.

    Any batch job that lists ``target`` before ``source`` sees the store as of the latest micro-batch, even while the
    stream is running. Existing files are never rewritten: the target receives changed registry rows and new history and
    queue rows, with ids that continue each table's sequence. Rejected calls are written to ``rejected_<feed>`` with the
    reason. Each registry is deduplicated by name, as in the replay jobs.

    Each batch applies its calls in ``seq`` order, and a duplicate ``seq`` is ignored however late it arrives. An
    out-of-order call takes effect on arrival.

    Return every history row with its entity's current status and, for workers, the queue length.
    """
    store = Store(spark, source)
    store.rely_on(*DATA_TABLES)
    runner = MicroBatchRunner(store, target, "stream_live_store")
    feeds = (
        store.stream(feed, files_per_batch).selectExpr(f"struct(*) AS {feed}")
        for feed in CALL_FEEDS
    )
    runner.catch_up(union_by_name(*feeds), _LiveStore(runner).apply)
    return _audit_trail(store.after(runner.results))


class _LiveStore:
    def __init__(self, runner: MicroBatchRunner):
        self.batches = runner
        self.workers, self.jobs = (
            Registry(runner, table, one_per_name=True) for table in ("workers", "jobs")
        )
        self.worker_history, self.job_history, self.queue = (
            AppendedRows(runner, table)
            for table in ("worker_history", "job_history", "messages")
        )
        self.seen = {
            feed: SortedTable(runner, f"seen_{feed}", "seq bigint")
            for feed in CALL_FEEDS
        }
        self.rejected = {
            feed: SortedTable(runner, f"rejected_{feed}", f"{ddl(feed)}, reason string")
            for feed in CALL_FEEDS
        }

    def apply(self, batch: DataFrame) -> None:
        spark = batch.sparkSession
        # A micro-batch is opaque to the optimizer. Materialize it so that column pruning applies to each feed.
        calls = materialize(batch)
        new_calls = run_in_parallel(
            spark, *(partial(self._new_calls, calls, feed) for feed in CALL_FEEDS)
        )
        worker_requests, job_requests, sends = new_calls
        worker_result, job_result = run_in_parallel(
            spark,
            lambda: self._replay(
                self.workers, worker_requests, journals.replay_workers
            ),
            lambda: self._replay(self.jobs, job_requests, journals.replay_jobs),
        )
        send_result = messages.build_outgoing_messages(sends, calendar_years=True)
        outgoing = union_by_name(
            messages.build_shutdown_commands(worker_requests),
            job_result.messages,
            send_result.accepted,
        )
        rejected_calls = (
            worker_result.rejected,
            job_requests.join(job_result.rejected.select("seq", "reason"), "seq"),
            send_result.rejected,
        )
        run_in_parallel(
            spark,
            lambda: self.worker_history.add(worker_result.history),
            lambda: self.job_history.add(job_result.history),
            lambda: self.queue.add(outgoing, messages.OUTGOING_COLUMNS),
            *(
                partial(self.rejected[feed].append, df)
                for feed, df in zip(CALL_FEEDS, rejected_calls)
            ),
            *(
                partial(self.seen[feed].append, df)
                for feed, df in zip(CALL_FEEDS, new_calls)
            ),
        )

    def _new_calls(self, calls: DataFrame, feed: str) -> DataFrame:
        feed_calls = calls.select(f"{feed}.*").where("seq IS NOT NULL")
        return materialize(self.seen[feed].unseen(feed_calls).distinct())

    def _replay(
        self,
        registry: Registry,
        requests: DataFrame,
        replay_fn: Callable[..., ChangeResult],
    ) -> ChangeResult:
        """Replay the requests against the rows they reference. A job's config stays null unless a request sets it."""
        old_rows = materialize(registry.read(named_in=requests))
        result = replay_fn(
            old_rows.selectExpr("*", "string(NULL) AS config"),
            requests,
            last_id=registry.ids.last,
        )
        _, n_created = run_in_parallel(
            requests.sparkSession,
            lambda: registry.merge(
                result.table,
                old_rows.join(result.table.select("id"), "id", "left_anti"),
            ),
            result.outcomes.where("created_by = seq").count,
        )
        registry.ids.use(n_created)
        self.batches.results.note_last_id(registry.table, registry.ids.last)
        return result


def _audit_trail(store: Store) -> DataFrame:
    def read_history_with_status(kind: str, key: tuple[str, str]) -> DataFrame:
        current_status = aggregate_by_key(
            store.read(f"{kind}s"), key, current_status="min_by(status, id)"
        )
        history = lookup(store.read(f"{kind}_history"), current_status, key)
        return history.selectExpr("*", f"'{kind}' AS kind").withColumnRenamed(
            key[-1], "subject"
        )

    queue_lengths = aggregate_by_key(
        store.read("messages"), HOST, n_queued="count(*)"
    ).withColumnRenamed("worker", "subject")
    worker_history = lookup(
        read_history_with_status("worker", WORKER),
        queue_lengths,
        ["cluster_id", "subject"],
    ).fillna({"n_queued": 0})
    state_cols = (
        "status",
        "lstatus",
        "worker",
        "weight",
        "worker_affinity",
        "error",
        "enabled <> 0 AS enabled",
        "pid",
    )
    return union_by_name(
        worker_history, read_history_with_status("job", JOB)
    ).selectExpr(
        "kind",
        "id",
        "cluster_id",
        "subject",
        "ts",
        *state_cols,
        "current_status",
        "n_queued",
    )
