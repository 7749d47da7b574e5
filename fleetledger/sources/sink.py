"""Incremental appends to a table in another store, with primary key enforcement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.predicates import is_between
from fleetledger.scale.keyed import null_safe_anti_join, union_by_name, aggregate_by_key
from fleetledger.sources.commits import PublishedSnapshot
from fleetledger.sources.folders import Folder, materialize
from fleetledger.sources.schemas import ddl, primary_key
from fleetledger.sources.store import CHANGED_DIR, Store

# File metadata that distinguishes a source file from an earlier version at the same path.
FILE_COLUMNS = "path string, length bigint, modificationTime timestamp"


class TableSink:
    """An append-only table that keeps ``key`` unique across loads. Loads must not run concurrently.

    Rows that are already stored are skipped. Rows that have a null key or conflict with the stored row for their key
    go to ``rejected_<table>``. Rerun an interrupted load to complete it.
    """

    def __init__(self, folder: Folder, table: str, key: Sequence[str] = ()):
        self.spark = folder.spark
        self.table = table
        self.key = list(key or primary_key(table))
        self.place = folder / f"{table}.parquet"
        self._rejected = folder / f"rejected_{table}.parquet"
        self._loaded_files = folder / "_loaded_files" / table
        if self.place.is_file():
            raise ValueError(
                f"{self.place.path} is a single file, to which nothing can be added"
            )

    def read(self) -> DataFrame:
        return self.place.scan(ddl(self.table))

    def load(self, source: Store) -> None:
        """Append the source's table, reading only files that are new or rewritten since an earlier load."""
        locations = [source.locate(self.table), *source.layers(self.table)]
        if self.place in locations:
            raise ValueError("a table cannot be appended to itself")
        files_df = union_by_name(
            *(
                _list_data_files(location, source.batches_in(location))
                for location in locations
            )
        )
        new_files_df = materialize(
            null_safe_anti_join(files_df, self._loaded_files.scan(FILE_COLUMNS))
        )
        file_groups = aggregate_by_key(
            new_files_df, ["place"], paths="collect_list(path)"
        ).collect()
        if not file_groups:
            return
        if any(
            location.path.endswith(f"{CHANGED_DIR}.parquet") for location in locations
        ):
            # Change records are partial rows, so they must be merged with the base table.
            self.append(source.read(self.table))
        else:
            self.append(
                union_by_name(
                    *(
                        self._rows_in(Folder(self.spark, root), paths)
                        for root, paths in file_groups
                    )
                )
            )
        self._loaded_files.append(new_files_df.drop("place").write)

    def append(self, df: DataFrame) -> None:
        """Append rows with the table's schema. Only keys are compared at first, so most rows are never shuffled."""
        stored_df, leading_key = self.read(), self.key[0]
        df = df.select(stored_df.columns)
        has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in self.key))
        # Keys mostly increase, so min/max statistics skip nearly all stored files.
        overlap_df = stored_df.where(
            is_between(
                leading_key, *df.select(F.min(leading_key), F.max(leading_key)).first()
            )
        )
        combined_df = union_by_name(
            overlap_df.selectExpr("*", "false AS _new"),
            df.where(~has_null_key).selectExpr("*", "true AS _new"),
        )
        duplicate_keys_df = materialize(
            aggregate_by_key(combined_df, self.key, _offers="count(*)")
            .where("_offers > 1")
            .select(self.key)
        )
        accepted_df = df.where(~has_null_key)
        rejected_df = df.where(has_null_key).selectExpr("*", "'null_key' AS reason")
        if not duplicate_keys_df.isEmpty():
            candidates_df = materialize(
                combined_df.join(duplicate_keys_df, self.key, "left_semi").distinct()
            )
            deduped_df = aggregate_by_key(
                candidates_df,
                self.key,
                won=f"min(struct(_new, {', '.join(df.columns)}))",
            ).select("won.*")
            conflicts_df = null_safe_anti_join(
                candidates_df.where("_new").drop("_new"), deduped_df.drop("_new")
            )
            accepted_df = union_by_name(
                accepted_df.join(duplicate_keys_df, self.key, "left_anti"),
                deduped_df.where("_new"),
            )
            rejected_df = union_by_name(
                rejected_df, conflicts_df.selectExpr("*", "'duplicate_key' AS reason")
            )
        new_rejected_df = null_safe_anti_join(
            rejected_df.distinct(),
            self._rejected.scan(f"{ddl(self.table)}, reason string"),
        )
        for location, output_df in (
            (self._rejected, new_rejected_df),
            (self.place, accepted_df.select(df.columns)),
        ):
            if not (location.exists() and output_df.isEmpty()):
                location.append(output_df.write)

    def _rows_in(self, location: Folder, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(ddl(self.table))
        return (
            reader if location.is_file() else reader.option("basePath", location.path)
        ).parquet(*paths)


def _list_data_files(location: Folder, snapshot: PublishedSnapshot | None) -> DataFrame:
    """List a table's data files without opening them. For a stream's table, list only those in ``snapshot``."""
    files_df = location.spark.read.load(location.path, "binaryFile")
    if snapshot:
        batch = F.regexp_extract("path", "/batch=([0-9]+)/[^/]+$", 1).cast("bigint")
        files_df = files_df.where(snapshot.includes(batch, F.col("path")))
    return files_df.select(
        "path", "length", "modificationTime", F.lit(location.path).alias("place")
    )
