"""The commit log for a stream's batches, and snapshot reads of the stream's tables.

A commit record lists renames: first those that add the batch's new files, then those that remove replaced files. The
renames run one at a time and a stream may stop between any two, so a file listing alone can expose a partial batch.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.sources.folders import Folder

COMMITS_DIR = "_commits"
REPLACED_DIR = "_replaced"


class PublishedSnapshot(NamedTuple):
    """The number of batches whose new files are all published, and the replaced files that may still be present."""

    batches: int
    replaced: list[str]

    def includes(self, batch: Column, path: Column) -> Column:
        """Return whether a file is in the snapshot. Its last four path segments are its path relative to the target."""
        return (batch < self.batches) & ~F.substring_index(path, "/", -4).isin(
            self.replaced
        )


def read_last_commit(target: Folder) -> tuple[int, dict]:
    """Return the number of batches committed to ``target`` and the last commit record (empty if there is none)."""
    count = max(
        (int(name) + 1 for name in (target / COMMITS_DIR).names() if name.isdigit()),
        default=0,
    )
    return count, _record(target, count - 1) if count else {}


def commit(target: Folder, batch_number: int, record: dict) -> bool:
    """Publish a batch's commit record. Return False and change nothing if another run committed that batch number."""
    (target / COMMITS_DIR).publish_text(str(batch_number), json.dumps(record))
    return _record(target, batch_number) == record


def takes_out(move: list[str]) -> bool:
    return move[1].startswith(REPLACED_DIR)


def get_published_snapshot(target: Folder) -> PublishedSnapshot:
    """Return the snapshot of a stream's tables that is currently visible to readers."""
    count, record = read_last_commit(target)
    if not count:
        return PublishedSnapshot(0, [])
    additions, removals = (
        [move for move in record["moves"] if takes_out(move) == is_removal]
        for is_removal in (False, True)
    )
    additions_done, removals_done = (
        not moves or (target / moves[-1][1]).exists() for moves in (additions, removals)
    )
    if not additions_done:
        return PublishedSnapshot(count - 1, [])
    return PublishedSnapshot(
        count, [] if removals_done else [src for src, _ in removals]
    )


def read_published(
    table: Folder, schema: str, snapshot: PublishedSnapshot | None = None
) -> DataFrame:
    """Read the rows that a stream had appended to a table as of ``snapshot``, which defaults to the current one.

    Files replaced by a later batch are read from ``REPLACED_DIR``.
    """
    target = table.parent
    schema = f"{schema}, until bigint, batch bigint"
    snapshot = snapshot or get_published_snapshot(target)
    # List the table first, so that a concurrently moved file may appear in both locations but is never missed.
    table_df = table.scan(schema)
    prefix = f"{table.name}/"
    moved_files = [
        file
        for file in _list_replaced_since(target, snapshot.batches)
        if file.startswith(prefix)
    ]
    replaced_df = (target / REPLACED_DIR / table.name).scan(
        schema, [file.removeprefix(prefix) for file in moved_files]
    )
    is_visible = snapshot._replace(replaced=snapshot.replaced + moved_files).includes(
        F.col("batch"), F.col("_metadata.file_path")
    )
    return table_df.where(is_visible).unionByName(
        replaced_df.where(F.col("batch") < snapshot.batches)
    )


def _record(target: Folder, batch_number: int) -> dict:
    return json.loads((target / COMMITS_DIR / str(batch_number)).read_text())


def _list_replaced_since(target: Folder, batch_number: int) -> Iterator[str]:
    """Yield the files that batches from ``batch_number`` onward have already moved to ``REPLACED_DIR``."""
    while (target / COMMITS_DIR / str(batch_number)).exists():
        removals = filter(takes_out, _record(target, batch_number)["moves"])
        yield from (src for src, dst in removals if (target / dst).exists())
        batch_number += 1
