"""Audit log helpers: build entries, read the latest rows and detect changes between consecutive rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.predicates import differing_fields
from fleetledger.model import RECENT_HISTORY_ROWS
from fleetledger.scale.timeline import Timeline, lag_value, reverse_row_number
from fleetledger.sources.schemas import SCHEMAS

# The columns compared for change detection.
TRACKED_WORKER_COLUMNS = ("status", "lstatus")
TRACKED_JOB_COLUMNS = (
    "status",
    "worker",
    "weight",
    "worker_affinity",
    "error",
    "enabled",
)


def entries(states: DataFrame, log_table: str) -> DataFrame:
    """Cast state rows to the schema of ``log_table``. Entries keep ``seq`` and are assigned an id when appended."""
    log_columns = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in SCHEMAS[log_table].items()
        if name != "id"
    )
    return states.selectExpr("seq", *log_columns)


def get_recent_rows(
    history: DataFrame, key: Sequence[str], rows: int = RECENT_HISTORY_ROWS
) -> DataFrame:
    """Return the latest ``rows`` rows per key by ``ts`` and ``id``, ranked in ``recency`` with 1 as the latest."""
    if rows <= int(
        history.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, each task applies the per-key limit before the shuffle, which also handles hot keys.
        recency_rank = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY ts DESC, id DESC)"
        ranked = history.selectExpr("*", f"{recency_rank} AS recency")
    else:
        timeline = Timeline.of(history, key, ["ts", "id"]).scan(
            recency=reverse_row_number()
        )
        ranked = timeline.derive(
            recency=F.least("recency", F.lit(rows + 1)).cast("int")
        ).rows
    return ranked.where(F.col("recency") <= rows)


def changes(
    history: DataFrame, key: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Return each key's first row in id order, plus every row that differs from the previous one in a tracked column.

    ``old`` holds the previous row's tracked values. ``changed`` lists the columns that differ, or is ``insert`` for
    the first row.
    """
    state = f"struct({', '.join(tracked_columns)})"
    timeline = (
        Timeline.of(history, key, ["id"])
        .scan(old=lag_value(state))
        .derive(new=state)
        .where("NOT (old <=> new)")
    )
    changed = F.when(F.isnull("old"), "insert").otherwise(
        differing_fields("old", "new", tracked_columns)
    )
    return timeline.rows.withColumn("changed", changed).drop("new")
