"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Pieces stream through one packer per bucket (the ``lane`` column). They arrive in short runs, each sorted by descending
length, so that short pieces fill the gaps left by long ones.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetledger.llm.batches import iter_text_chunks, clean_text, release_memory
from fleetledger.llm.frames import unpack_row, pack_row
from fleetledger.llm.tokens import ID_BYTES, WholeTokenEncoder
from fleetledger.sources.folders import materialize

Batches = Iterator[pa.RecordBatch]

PIECE_SCHEMA = pa.schema(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
PIECE_DDL = "piece int, start long, length long, ids binary"
PLACEMENT_DDL = "sequence_id long, offset long"

MAX_OPEN_BINS = 4096

# A tokenizing task may also buffer a run of pieces with their token ids, so it uses smaller text chunks.
TOKENIZE_CHUNK_BYTES = 3 * 2**18

# Number of pieces per open bin in a sorted run and in a hash bucket.
RUN_PIECES_PER_BIN = 2
BUCKET_PIECES_PER_BIN = 8

# The low bits of a sequence id hold its index within the bucket.
BUCKET_SHIFT = 32


class BestFitPacker:
    """An online best-fit bin packer with at most ``open_bins`` open bins.

    Bit ``n`` of a bitset is set when an open bin has ``n`` free slots. The best fit for an item is then the lowest set
    bit at or above the item's length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity = capacity
        self.open_bins = open_bins
        self.n_open = self.n_used = 0
        self._spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or in a new bin. Return the bin id and the item's offset."""
        if not 0 <= length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self.capacity}"
            )
        if self._spaces >> length:
            bin_id, space = self._take_fullest(length)
        else:
            bin_id, space = self.n_used, self.capacity
            self.n_used += 1
        if remaining := space - length:
            if self.n_open == self.open_bins:
                self._take_fullest(0)
            self._bins_by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - space

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        candidate_bits = self._spaces >> min_space
        space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        bins = self._bins_by_space[space]
        if len(bins) == 1:
            self._spaces ^= 1 << space
        self.n_open -= 1
        return bins.pop(), space


def tokenize_into_pieces(
    docs: DataFrame, encoder: WholeTokenEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields a single one-token piece. Only documents
    longer than ``capacity`` are split, with the remainder in the first piece. Duplicate rows are tokenized separately.
    """
    texts = docs.select("doc_id", clean_text("text").alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_batches, encoder, capacity, end_id),
        _extend_schema(texts.drop("text"), PIECE_DDL),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within that sequence, replacing existing columns of those names.

    Pieces are hashed evenly into buckets, regardless of their order, ids and contents. Ties are broken by a hash of
    ``doc_id`` and ``piece``, and a null ``length`` is treated as 0. The bucketing hash is materialized first, so a
    retried task packs identical buckets.
    """
    hashed = materialize(
        pieces.select(
            pack_row(), F.xxhash64(F.monotonically_increasing_id()).alias("lot")
        )
    )
    n_buckets = max(1, math.ceil(hashed.count() / (BUCKET_PIECES_PER_BIN * open_bins)))
    bucketed = hashed.withColumns(
        {"lane": F.pmod("lot", F.lit(n_buckets)), "length": F.zeroifnull("row.length")}
    )
    ordered = bucketed.repartition("lane").sortWithinPartitions(
        "lane", F.xxhash64("row.doc_id", "row.piece"), "lot"
    )
    packed = ordered.mapInArrow(
        partial(_pack_batches, capacity, open_bins),
        _extend_schema(ordered, PLACEMENT_DDL),
    )
    return unpack_row(packed, "sequence_id", "offset")


def pack_shuffled(
    docs: DataFrame, encoder: WholeTokenEncoder, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Combine :func:`tokenize_into_pieces` and :func:`pack_pieces` in one pass without a Spark shuffle.

    Each partition is one bucket. Packing is equally efficient for randomly ordered documents, such as the output of
    dataset mixing, but less efficient for sorted input. Mixing also repeats documents, so each piece gets a
    ``copy_id`` that uniquely identifies its input row.
    """

    def tokenize_and_pack(batches: Batches) -> Batches:
        yield from _pack_batches(
            capacity,
            MAX_OPEN_BINS,
            _tokenize_batches(encoder, capacity, end_id, batches),
        )
        release_memory()

    copy_id = F.monotonically_increasing_id().alias("copy_id")
    bucket = F.spark_partition_id().alias("lane")
    texts = docs.select("doc_id", copy_id, bucket, clean_text("text").alias("text"))
    return texts.mapInArrow(
        tokenize_and_pack, _extend_schema(texts.drop("text"), PIECE_DDL, PLACEMENT_DDL)
    ).drop("lane")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
    )
    return grouped.selectExpr(
        "sequence_id",
        concat_ids_expr,
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def build_sequence_layout(
    docs: DataFrame, encoder: WholeTokenEncoder, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize and pack documents, replacing the token ids with an ``ids_crc32`` checksum to avoid shuffling them.

    Null, empty, long and duplicate texts are handled as in :func:`tokenize_into_pieces`, and ties are broken as in
    :func:`pack_pieces`. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    pieces = tokenize_into_pieces(docs, encoder, capacity, end_id)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def _extend_schema(df: DataFrame, *column_ddls: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(", ".join(column_ddls))])


def _tokenize_batches(
    encoder: WholeTokenEncoder, capacity: int, end_id: int, batches: Batches
) -> Batches:
    """Tokenize each row's ``text`` and emit one row per piece."""
    end_token = end_id.to_bytes(ID_BYTES, "little")
    piece_bytes = capacity * ID_BYTES
    for batch in batches:
        passthrough = batch.drop_columns("text")
        row_offset = 0
        for texts in iter_text_chunks(batch["text"], TOKENIZE_CHUNK_BYTES):
            pieces = []
            for row, ids in enumerate(
                (ids + end_token for ids in encoder.encode(texts).to_pylist()),
                row_offset,
            ):
                stops = range(
                    (len(ids) - 1) % piece_bytes + 1, len(ids) + 1, piece_bytes
                )
                for piece, (start, stop) in enumerate(zip((0, *stops), stops)):
                    pieces.append(
                        (
                            row,
                            piece,
                            start // ID_BYTES,
                            (stop - start) // ID_BYTES,
                            ids[start:stop],
                        )
                    )
            row_offset += len(texts)
            rows, *fields = zip(*pieces)
            columns = [
                *passthrough.take(list(rows)).columns,
                *map(pa.array, fields, PIECE_SCHEMA.types),
            ]
            yield pa.record_batch(
                columns, [*passthrough.schema.names, *PIECE_SCHEMA.names]
            )


def _pack_batches(capacity: int, open_bins: int, batches: Batches) -> Batches:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and ``offset``. Input must be sorted by ``lane``."""
    bucket = packer = None
    for run in _rebatch(batches, RUN_PIECES_PER_BIN * open_bins):
        buckets = run["lane"].to_pylist()
        lengths = run["length"].to_pylist()
        sequence_ids, offsets = np.empty((2, len(run)), np.int64)
        for row in np.lexsort((np.negative(lengths), buckets)).tolist():
            if buckets[row] != bucket:
                bucket = buckets[row]
                packer = BestFitPacker(capacity, open_bins)
            bin_id, offsets[row] = packer.place(lengths[row])
            sequence_ids[row] = bucket << BUCKET_SHIFT | bin_id
        yield from run.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        ).to_batches()
        # Free this run now; otherwise it stays in memory until the next one is fully buffered.
        del run
        release_memory()


def _rebatch(batches: Batches, batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        n_ready = len(table) - len(table) % batch_size
        yield from (
            table.slice(start, batch_size) for start in range(0, n_ready, batch_size)
        )
        buffered = table.slice(n_ready).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
