"""Long-term storage for history tables, partitioned by day for reporting or bucketed by subject for lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.predicates import equals, is_between
from fleetledger.sources.folders import Folder
from fleetledger.sources.schemas import ddl
from fleetledger.sources.store import conform_to_schema


class HistoryArchive:
    """A day-partitioned archive that deduplicates overlapping loads by id. Loads must not run concurrently."""

    def __init__(self, folder: Folder, table: str):
        self.folder = folder
        self.table = table

    def read(self) -> DataFrame:
        """Return all archived rows with their ``log_day``. Filtering on that column prunes partitions."""
        return self.folder.spark.read.schema(
            f"{ddl(self.table)}, log_day date"
        ).parquet(self.folder.path)

    def load(self, history_df: DataFrame) -> None:
        """Append rows whose id is not archived yet. Idempotent, so a completed or partial load is safe to rerun."""
        df = conform_to_schema(history_df, self.table).withColumn(
            "log_day", F.expr("CAST(ts AS date)")
        )
        if self.folder.exists():
            # History rows are immutable, so duplicates can only be in the date range that this load covers.
            first_day, last_day = df.selectExpr("min(log_day)", "max(log_day)").first()
            archived_df = self.read().where(
                F.col("log_day").between(first_day, last_day)
            )
            df = df.join(archived_df.select("id"), "id", "left_anti")
        self.folder.append(df.hint("rebalance", "log_day").write.partitionBy("log_day"))


class SubjectIndex:
    """A history table hash-bucketed by subject (worker or job), with files sorted by subject and time.

    A lookup reads a single bucket and uses Parquet statistics to skip other subjects. Like the archive, the index is
    append-only and deduplicates overlapping loads. Loads must not run concurrently.
    """

    BUCKETS_MARK = "_buckets-"

    def __init__(self, folder: Folder, table: str, key: Sequence[str]):
        self.folder = folder
        self.table = table
        self.key = key

    def read(self) -> DataFrame:
        """Return all rows with their ``bucket``."""
        return self.folder.spark.read.schema(f"{ddl(self.table)}, bucket int").parquet(
            self.folder.path
        )

    def load(self, history_df: DataFrame, num_buckets: int) -> None:
        """Append rows whose id is not stored yet. ``num_buckets`` is fixed by the first load and ignored afterwards."""
        df = conform_to_schema(history_df, self.table)
        if self.folder.names(self.BUCKETS_MARK):
            stored_df = self.read().where(
                is_between("id", *df.selectExpr("min(id)", "max(id)").first())
            )
            df = df.join(stored_df.select("id"), "id", "left_anti")
        else:
            (self.folder / f"{self.BUCKETS_MARK}{num_buckets}").create()
        # Range partitioning spreads even a heavily skewed subject across several tasks.
        sorted_df = df.withColumn("bucket", self._bucket(*self.key)).orderBy(
            "bucket", *self.key, "ts", "id"
        )
        self.folder.append(sorted_df.write.partitionBy("bucket"))

    def rows_of(self, cluster_id: int, subject: str) -> DataFrame:
        """Return the rows for one subject, or an empty DataFrame if it is unknown."""
        spark = self.folder.spark
        (bucket,) = (
            spark.range(1)
            .select(self._bucket(F.lit(cluster_id).cast("bigint"), F.lit(subject)))
            .first()
        )
        bucket_folder = self.folder / f"bucket={bucket}"
        df = spark.read.schema(ddl(self.table)).parquet(
            *[bucket_folder.path] * bucket_folder.exists()
        )
        return df.where(equals(**dict(zip(self.key, (cluster_id, subject)))))

    def _bucket(self, *key_columns: Column | str) -> Column:
        markers = self.folder.names(self.BUCKETS_MARK)
        if not markers:
            raise ValueError(f"{self.folder.path} holds no index")
        return F.pmod(
            F.xxhash64(*key_columns),
            F.lit(int(markers[0].removeprefix(self.BUCKETS_MARK))),
        )
