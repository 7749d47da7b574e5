"""Row-level change log for a keyed table, stored in one partition per batch alongside the immutable base table.

A change is either an upsert (the row's current state) or a tombstone (its key with ``removed`` set). A job's config is
too large to repeat with every status change, so ``config`` is null unless the change sets it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.scale.keyed import aggregate_by_key
from fleetledger.sources.folders import Folder

# Every Nth batch is compacted to hold the latest change for each key, so readers can skip all earlier batches.
BATCHES_PER_COMPACTION = 16


def read_changes(
    folder: Folder, schema: str, before_batch: int | None = None
) -> DataFrame:
    """Read the changes since the last compaction, with their ``batch``, excluding ``before_batch`` and later."""
    all_batches = (int(name.removeprefix("batch=")) for name in folder.names("batch="))
    batches = [n for n in all_batches if before_batch is None or n < before_batch]
    min_batch = (
        max(batches, default=0) // BATCHES_PER_COMPACTION * BATCHES_PER_COMPACTION
    )
    return folder.scan(
        f"{schema}, removed boolean, batch bigint",
        [f"batch={n}" for n in batches if n >= min_batch],
    )


def get_latest_changes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, with that key's latest non-null config."""
    fields = ", ".join(df.drop(*key, "batch", "config").columns)
    config_agg = (
        {"config": "max_by(config, nvl2(config, batch, NULL))"}
        if "config" in df.columns
        else {}
    )
    return aggregate_by_key(
        df, key, _last=f"max_by(struct({fields}), batch)", **config_agg
    ).select(*key, "_last.*", *config_agg)


def apply_changes(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply upserts and deletes to a table by id. Filters are still pushed down to the scan of unchanged rows."""
    changed_ids_df = changes_df.select("id")
    upserts_df = get_latest_changes(changes_df, ["id"]).where("removed IS NULL")
    if "config" in base_df.columns:
        configs_df = base_df.selectExpr("id", "config AS _stored").join(
            changed_ids_df, "id", "left_semi"
        )
        upserts_df = upserts_df.join(configs_df, "id", "left").withColumn(
            "config", F.coalesce("config", "_stored")
        )
    return base_df.join(changed_ids_df, "id", "left_anti").unionByName(
        upserts_df.select(base_df.columns)
    )
