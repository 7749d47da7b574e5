"""Detect benchmark contamination in a corpus using a word-level Wu-Manber search."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import (
    clean_text,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    build_struct_array,
    utf8_bytes,
)
from fleetledger.llm.frames import (
    restore_column_names,
    row_key,
    alias_columns_by_position,
    unpack_row,
    pack_row,
    with_struct_fields,
)
from fleetledger.llm.wu_manber import PatternIndex
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.scale.timeline import Timeline, running_sum
from fleetledger.sources.folders import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. The table maps A-Z to a-z and separators to 0.
WORD_PATTERN = r"[0-9A-Za-z[^\x00-\x7F]]+"
NORMALIZATION_TABLE = bytes(
    n if n > 127 or chr(n) in string.ascii_letters + string.digits else 0
    for n in range(256)
).lower()

# Long items are split into overlapping chunks of this many windows, so an item does not have to fit in one shard.
PIECE_WINDOWS = 4096

SPAN_TYPE = "struct<first_word: long, end_word: long, start: long, end: long>"
FINDINGS_TYPE = f"n_words long, spans array<{SPAN_TYPE}>, item_ids array<string>"
MAX_SHARD_BYTES = 16 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, the ``spans`` that match the benchmark, and the matched ``item_ids`` as sorted strings.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is an n-gram of ``window`` words from an item, or the
    whole item if it is shorter. Matching ignores ASCII case. A span is a maximal run of words covered by matching
    windows. It has word offsets (``first_word``, ``end_word``) and code point offsets (``start``, ``end``), both
    zero-based and end-exclusive. Rows with the same ``item_id``, including null, form one item, but windows never
    cross rows.

    Null and empty texts have no words in either input. Long texts are searched in full, duplicate rows each get a
    result, and empty input gives empty output. Existing columns with the same names as the added ones are replaced.

    Each task receives at most ``max_bytes`` of benchmark words and ids, plus one chunk of an item. If the benchmark
    fits, ``docs`` is not shuffled. A larger benchmark is sharded, with one pass over ``docs`` per shard.
    """
    if window < 1:
        raise ValueError("a window needs a word")

    def match_shard(shard: DataFrame) -> Column:
        return map_texts(
            "text", BenchmarkIndex(shard.toArrow(), window).scan, FINDINGS_TYPE
        )

    *other_shards, last_shard = _shard_benchmark(benchmark, window, max_bytes)
    if not other_shards:
        return with_struct_fields(docs, match_shard(last_shard))
    shard_results = (
        with_struct_fields(docs.select(row_key(), "text"), match_shard(shard)).drop(
            "text"
        )
        for shard in other_shards
    )
    matches = union_by_name(
        *(materialize(df.where("size(spans) > 0").distinct()) for df in shard_results)
    )
    matches_by_doc = aggregate_by_key(
        matches,
        ["row_key"],
        spans="flatten(collect_list(spans))",
        items="flatten(collect_list(item_ids))",
    )
    rows = lookup(
        docs.select(
            *alias_columns_by_position(docs),
            row_key(),
            match_shard(last_shard).alias("found"),
        ),
        matches_by_doc,
        ["row_key"],
    )
    result_columns = {
        "n_words": F.col("found.n_words"),
        "spans": F.expr("concat(found.spans, coalesce(spans, array()))"),
        "item_ids": F.expr(
            "array_sort(array_union(found.item_ids, coalesce(items, array())))"
        ),
    }
    return _with_merged_spans(rows.withColumns(result_columns)).select(
        *restore_column_names(docs, *result_columns)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    scanned = find_contamination(
        docs.select("doc_id", "text", pack_row()), benchmark, window
    )
    return unpack_row(scanned.where("size(spans) = 0"))


def mask_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, mark: str = ""
) -> DataFrame:
    """Replace each span found by :func:`find_contamination` with ``mark``. All rows are kept; null texts stay null."""
    scanned = find_contamination(
        docs.select("doc_id", "text", pack_row()), benchmark, window
    )
    clean_segments = F.expr(
        """
        zip_with(concat(array(0L), spans.end), concat(spans.start, array(bigint(length(text)))),
                 (start, stop) -> substring(text, int(start) + 1, int(stop - start)))"""
    )
    masked_text = F.when(
        F.size("spans") > 0, F.array_join(clean_segments, mark)
    ).otherwise(F.col("text"))
    return unpack_row(
        scanned.select(F.col("row").withField("text", masked_text).alias("row"))
    )


def count_leaks_by_item(scanned: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per ``item_id`` (as a string), with its match count ``n_documents`` and minimum ``doc_id``.

    ``scanned`` is the output of :func:`find_contamination`. Items with no matching documents can still be used to
    evaluate a model trained on the corpus. Null is treated as a regular id, and duplicate rows in ``scanned`` each
    count. Counts are partially aggregated before the shuffle, so an item that matches most documents causes no skew.
    """
    matches = scanned.selectExpr(
        "explode(item_ids) AS item_id", "doc_id", "true AS is_hit"
    )
    items = benchmark.select(F.col("item_id").cast("string"))
    return aggregate_by_key(
        union_by_name(matches, items),
        ["item_id"],
        n_documents="count(is_hit)",
        doc_id="min(doc_id)",
    )


class BenchmarkIndex:
    """N-gram index for one benchmark shard. Word ids start at 1, and out-of-vocabulary words map to 0."""

    def __init__(self, chunks: pa.Table, window: int):
        self.item_ids = pc.unique(chunks["item_id"]).sort()
        words = _Words.of(chunks["text"].combine_chunks())
        self.vocabulary = pc.unique(words.spellings)
        symbols = self._symbols(words)
        counts = np.diff(words.bounds)
        self.piece_ends, self.piece_items = (
            words.bounds[1:],
            pc.index_in(chunks["item_id"], self.item_ids).to_numpy(),
        )
        # Index each pattern length separately, or one short item would limit the shift distance for all patterns.
        lengths = np.minimum(counts, window)
        self.patterns = [
            PatternIndex(
                symbols,
                concat_ranges(
                    words.bounds[:-1][lengths == size],
                    counts[lengths == size] - size + 1,
                ),
                size,
            )
            for size in np.unique(lengths).tolist()
        ]

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = _Words.of(texts)
        symbols = self._symbols(words)
        matches = [np.empty((3, 0), int)]
        items_by_row = [np.empty(0, int)] * len(texts)
        for pattern_index in self.patterns:
            starts, pattern_ids = pattern_index.search(symbols)
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = np.flatnonzero(
                starts + pattern_index.length <= words.bounds[rows + 1]
            )
            rows, starts, pattern_ids = (
                values[in_bounds[np.argsort(starts[in_bounds])]]
                for values in (rows, starts, pattern_ids)
            )
            matches.append(np.stack((rows, starts, starts + pattern_index.length)))
            matched_rows, row_offsets = np.unique(rows, return_index=True)
            for row, row_pattern_ids in zip(
                matched_rows, np.split(pattern_ids, row_offsets[1:])
            ):
                chunk_indices = np.searchsorted(
                    self.piece_ends, pattern_index.sources_of(row_pattern_ids), "right"
                )
                items_by_row[row] = np.union1d(
                    items_by_row[row], self.piece_items[chunk_indices]
                )
        flat_item_ids = self.item_ids.take(np.concatenate(items_by_row))
        item_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, items_by_row))), flat_item_ids
        )
        spans = _build_spans(texts, words, *np.hstack(matches))
        return build_struct_array(
            n_words=np.diff(words.bounds), spans=spans, item_ids=item_ids
        )

    def _symbols(self, words: "_Words") -> np.ndarray:
        return (
            pc.index_in(words.spellings, self.vocabulary).fill_null(-1).to_numpy() + 1
        ).astype(np.uint32)


class _Words(NamedTuple):
    """The words of a batch of texts and their byte offsets. The words of text ``n`` start at index ``bounds[n]``."""

    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        data, offsets = _concat_with_spaces(texts)
        normalized = data.tobytes().translate(NORMALIZATION_TABLE)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) > 0, prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(normalized.translate(None, b"\0")),
        ]
        tokens = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return cls(tokens, starts, ends, np.searchsorted(starts, offsets))


def _concat_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, appending a space to each so that words cannot cross text boundaries."""
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    return utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.large_string()), empty, space)
    )


def _build_spans(
    texts: pa.Array,
    words: _Words,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Merge adjacent or overlapping matches into a list of spans for each text."""
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    data, offsets = _concat_with_spaces(texts)
    continuation_offsets = np.flatnonzero(data >> 6 == 2)
    byte_offsets = np.stack((offsets[rows], words.starts[starts], words.ends[ends - 1]))
    char_base, start, end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    word_base = words.bounds[rows]
    spans = build_struct_array(
        first_word=starts - word_base,
        end_word=ends - word_base,
        start=start - char_base,
        end=end - char_base,
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)), spans
    )


def _shard_benchmark(
    benchmark: DataFrame, window: int, max_bytes: int
) -> list[DataFrame]:
    """Split the items into distinct (``item_id``, ``text``) chunks, grouped into one or more shards of bounded size."""
    words = F.regexp_extract_all(clean_text("text"), F.lit(WORD_PATTERN), 0)
    items = benchmark.select(
        F.col("item_id").cast("string"), words.alias("words")
    ).where("size(words) > 0")
    n_windows = f"greatest(1, size(words) - {window - 1})"
    chunk_starts = items.selectExpr(
        "*", f"explode(sequence(1, {n_windows}, {PIECE_WINDOWS})) AS cut"
    )
    text_expr = (
        f"array_join(slice(words, cut, {PIECE_WINDOWS + window - 1}), ' ') AS text"
    )
    chunks = materialize(chunk_starts.selectExpr("item_id", text_expr).distinct())
    size_expr = "octet_length(text) + zeroifnull(octet_length(item_id))"
    if chunks.selectExpr(f"zeroifnull(sum({size_expr}))").first()[0] <= max_bytes:
        return [chunks]
    timeline = Timeline.of(
        chunks.withColumn("whole", F.lit(0)), ["whole"], ["item_id", "text"]
    )
    cumulative = timeline.scan(n_bytes=running_sum(size_expr)).rows
    sharded = materialize(
        cumulative.selectExpr(
            "item_id", "text", f"(n_bytes - 1) DIV {max_bytes:d} AS shard"
        ),
        ["shard"],
    )
    shard_ids = sorted(
        shard_id for (shard_id,) in sharded.select("shard").distinct().collect()
    )
    return [
        sharded.where(F.col("shard") == shard_id).drop("shard")
        for shard_id in shard_ids
    ]


def _with_merged_spans(rows: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ``spans`` in each row.

    Starts and ends are sorted independently. A new span begins wherever a start is greater than the previous end.
    """
    sorted_endpoints = {
        "heads": F.expr(
            "sort_array(transform(spans, span -> struct(span.first_word, span.start)))"
        ),
        "tails": F.expr(
            "sort_array(transform(spans, span -> struct(span.end_word, span.end)))"
        ),
    }
    merge_expr = """
        zip_with(filter(heads, (head, n) -> n = 0 OR head.first_word > get(tails, n - 1).end_word),
                 filter(tails, (tail, n) -> n = size(tails) - 1 OR get(heads, n + 1).first_word > tail.end_word),
                 (head, tail) -> struct(head.first_word, tail.end_word, head.start, tail.end))"""
    return rows.withColumns(sorted_endpoints).withColumn("spans", F.expr(merge_expr))
