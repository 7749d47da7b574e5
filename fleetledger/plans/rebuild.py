"""Full rebuild of the store from a snapshot and all feeds."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetledger.model import CALL_FEEDS, CLUSTER, FEED_END, JOB, WORKER
from fleetledger.operators import audits, coordinator, delivery, journals, messages
from fleetledger.scale.keyed import union_by_name, aggregate_by_key
from fleetledger.scale.numbering import assign_next_ids
from fleetledger.session import run_in_parallel
from fleetledger.sources.schemas import DATA_TABLES
from fleetledger.sources.store import Source, Store


def replay_coordinator(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Rebuild the store by replaying all four feeds over its snapshot in timestamp order, and summarize each cluster.

    The updated registries and queue and the new history rows are written to the target. List the target before the
    source to use it as the snapshot for the next batch of feeds. Registries are deduplicated by name, and the dropped
    duplicates are written to ``dropped_workers`` and ``dropped_jobs``. Undelivered messages are purged if they have
    expired at ``as_of``. Each stage checkpoints its output tables, so an interrupted run resumes with the incomplete
    stages.

    Rejections and deliveries reference calls by chronological sequence number, which can be looked up in ``calls``.
    """
    store = Store(spark, source)
    inputs = {
        table: store.read(table) for table in (*DATA_TABLES, *CALL_FEEDS, "heartbeats")
    }
    last_ids = {table: store.last_id(table) for table in DATA_TABLES}
    rebuild = _Rebuild(
        inputs, last_ids, store.output(target, "replay_coordinator", as_of=as_of), as_of
    )
    rebuild.order_calls()
    run_in_parallel(spark, rebuild.run_workers, rebuild.run_jobs_and_queue)
    return rebuild.summary(store.after(rebuild.results))


@dataclass(frozen=True)
class _Rebuild:
    inputs: dict[str, DataFrame]
    last_ids: dict[str, int | None]
    results: Store
    as_of: datetime

    def order_calls(self) -> None:
        if not self.results.has("calls"):
            self.results.write(
                calls=coordinator.merge_feeds_by_time(
                    {feed: self.inputs[feed] for feed in CALL_FEEDS}
                )
            )

    def run_workers(self) -> None:
        if self.results.has(
            "workers",
            "dropped_workers",
            "worker_history_added",
            "rejected_worker_requests",
        ):
            return
        existing_workers = self.inputs["workers"]
        requests = self._calls("worker_requests")
        change = coordinator.run_workers(
            existing_workers,
            requests,
            self.inputs["heartbeats"],
            self.last_ids["workers"],
        )
        self.results.write_thinned(
            workers=change.table,
            dropped_workers=journals.find_shadowed_rows(existing_workers, WORKER),
            worker_history_added=self._numbered("worker_history", change.history),
            rejected_worker_requests=change.rejected,
        )

    def run_jobs_and_queue(self) -> None:
        self._run_jobs()
        self._run_queue()

    def summary(self, rebuilt_store: Store) -> DataFrame:
        cluster_summary = audits.summarize_clusters(
            *map(rebuilt_store.read, ("workers", "jobs", "messages")), self.as_of
        )
        table_by_metric = {
            "n_worker_entries": "worker_history",
            "n_job_entries": "job_history",
            "n_delivered": "deliveries",
        }
        metric_dfs = (
            rebuilt_store.read(table).selectExpr(*CLUSTER, f"1 AS {name}")
            for name, table in table_by_metric.items()
        )
        activity_counts = aggregate_by_key(
            union_by_name(*metric_dfs),
            CLUSTER,
            **{name: f"count({name})" for name in table_by_metric},
        )
        return (
            cluster_summary.drop("n_expired")
            .join(activity_counts, "cluster_id", "full")
            .fillna(0)
        )

    def _run_jobs(self) -> None:
        if self.results.has(
            "jobs",
            "dropped_jobs",
            "job_history_added",
            "rejected_job_requests",
            "stop_commands",
        ):
            return
        change = journals.replay_jobs(
            self.inputs["jobs"], self._calls("job_requests"), self.last_ids["jobs"]
        )
        self.results.write_thinned(
            jobs=change.table,
            dropped_jobs=journals.find_shadowed_rows(self.inputs["jobs"], JOB),
            job_history_added=self._numbered("job_history", change.history),
            rejected_job_requests=change.rejected,
            stop_commands=change.messages,
        )

    def _run_queue(self) -> None:
        if self.results.has("messages", "deliveries", "rejected_sends"):
            return
        sent, rejected = messages.build_outgoing_messages(self._calls("message_sends"))
        outgoing = union_by_name(
            sent,
            self.results.read("stop_commands"),
            messages.build_shutdown_commands(self._calls("worker_requests")),
        )
        last_id = self.last_ids["messages"]
        delivery_result = delivery.deliver(
            self.inputs["messages"],
            outgoing,
            self.inputs["heartbeats"],
            self.as_of,
            last_id,
        )
        self.results.write_thinned(
            messages=delivery_result.remaining,
            deliveries=delivery_result.deliveries,
            rejected_sends=rejected,
        )

    def _calls(self, feed: str) -> DataFrame:
        return coordinator.select_feed_calls(self.results.read("calls"), feed)

    def _numbered(self, table: str, entries: DataFrame) -> DataFrame:
        return assign_next_ids(
            entries, "seq", self.inputs[table], self.last_ids[table]
        ).drop("seq")
