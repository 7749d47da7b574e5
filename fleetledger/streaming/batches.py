"""The micro-batch loop, which applies each batch of a stream atomically and exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter

from fleetledger.sources.commits import commit, read_last_commit, takes_out
from fleetledger.sources.folders import Folder, short_lived_tables
from fleetledger.sources.store import Store, TargetInUse

# Trigger interval, such as "10 seconds". When set, a stream keeps running and polls for new files at this interval.
INTERVAL_SETTING = "spark.fleetledger.streamInterval"


class MicroBatchRunner:
    """Runs the micro-batches of the streaming ``job``, reading from ``source`` and writing to ``results``.

    A batch only stages files, so it sees all tables as of the previous batch. It then commits by publishing one small
    record that lists the file moves and holds ``notes``, the metadata for the next batch, such as the last id used.
    A batch interrupted before its commit is rerun, while one interrupted afterwards only completes its moves.
    If two runs overlap, the slower one fails with a commit conflict and leaves its input for the next run.
    """

    def __init__(self, source: Store, target: str | None, job: str, **settings: object):
        self.source = source
        self.results = source.output(target, job, **settings)
        self.folder = self.results.folder
        self._resume()

    def catch_up(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> None:
        """Pass each new micro-batch of ``stream_df`` to ``handler``. If ``INTERVAL_SETTING`` is set, run until stopped.

        Spark never reads a path twice, so when a single-file feed has been rewritten, the stream replays its feeds
        from the start. ``handler`` must treat rows that it has already seen as redeliveries.
        """
        suffix = self.source.file_feeds_mark()
        interval = self.folder.spark.conf.get(INTERVAL_SETTING, None)
        if interval and suffix:
            raise ValueError(
                "a stream that keeps running needs feeds that are folders, to which files are added"
            )
        checkpoint = f"_progress{suffix}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._last_input != (input_id := f"{checkpoint}/{batch_id}"):
                with short_lived_tables(self.folder.spark):
                    handler(batch_df)
                record = {
                    "input": input_id,
                    "notes": self.notes,
                    "moves": sorted(self._moves, key=takes_out),
                }
                if not commit(self.folder, self.number, record):
                    raise TargetInUse(
                        f"another run has committed batch {self.number} to {self.folder.path}"
                    )
                self.number += 1
                self._finish(record)
            elif mode != "append":
                # Spark only saves aggregation state if the batch is evaluated, so force that with a no-op write.
                batch_df.write.save(format="noop", mode="append")

        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", (self.folder / checkpoint).path
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer.foreachBatch(process_batch).trigger(**trigger).start().awaitTermination()
        # An explicitly stopped query returns normally, even in the middle of a batch.
        self._resume()

    def stage(self, writer: DataFrameWriter) -> Folder:
        """Write Parquet files to a staging path that is hidden from readers."""
        writer.parquet((staged := self.folder.staging_place()).path)
        return staged

    def move(self, src: Folder, dst: Folder) -> None:
        """Schedule a file or folder in the results to be renamed after the batch commits."""
        self._moves.append(
            [
                location.path.removeprefix((self.folder / "").path)
                for location in (src, dst)
            ]
        )

    def _resume(self) -> None:
        self.number, record = read_last_commit(self.folder)
        self._finish(record or {"input": None, "notes": {}, "moves": []})

    def _finish(self, record: dict) -> None:
        for src, dst in record["moves"]:
            (self.folder / src).move_unless_present(self.folder / dst)
        self._last_input, self.notes, self._moves = record["input"], record["notes"], []
