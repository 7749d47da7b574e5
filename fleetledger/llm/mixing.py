"""Mix sources to target weights using systematic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.frames import (
    restore_column_names,
    alias_columns_by_position,
    deterministic_uniform,
    unpack_row,
    pack_row,
)
from fleetledger.llm.words import WORD_PATTERN
from fleetledger.scale.keyed import aggregate_by_key
from fleetledger.scale.numbering import number_rows
from fleetledger.sources.folders import materialize

# Salt each (source, size) group into this many buckets (``lane``) so heavy duplication does not skew a single task.
NUM_BUCKETS = 4096
CELL_KEYS = ["origin", "size", "lane"]

# Accumulate expected copies as decimals so rounding errors cannot skip or double-count an integer boundary.
DECIMAL_TYPE = "decimal(17, 12)"


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, with sources in code point order, null last."""
    indexed_sources = number_rows(
        docs.select("source").distinct(),
        [F.asc_nulls_last("source")],
        "place",
        after=-1,
    )
    weight = F.lit([float(weight) for weight in pattern])[F.col("place") % len(pattern)]
    return indexed_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add the word count ``size``, the source's ``source_size`` and ``target``, and the number of ``copies`` to sample.

    A budget of ``volume`` times the total word count is allocated to the sources by ``weight``. Each target is capped
    at ``max_repeats`` times the source size, and any excess is redistributed to the other sources. Null is treated as
    a regular source. Sources with no weight or no words get nothing, and multiple weights for one source are summed.

    Each document has ``target / source_size`` expected copies. These are summed cumulatively within each source from a
    single random offset, and a document is sampled once for every integer its interval crosses. Documents are ordered
    by size, so the sampled word count differs from the target by at most the longest document. Ties are broken by a
    hash of id and text, so the result depends only on the rows and the ``seed``. Duplicate rows count separately.

    Null and empty texts have size 0, and long texts are never truncated. Empty input gives empty output. Existing
    columns with the same names as the added ones are replaced.
    """
    doc_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    keyed_docs = docs.select(
        *alias_columns_by_position(docs),
        F.struct("source").alias("origin"),
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
        F.pmod(doc_hash, F.lit(NUM_BUCKETS)).alias("lane"),
        doc_hash.alias("tag"),
    )
    cells = _count_cells(keyed_docs)
    docs_with_offsets = keyed_docs.join(
        _with_cell_offsets(
            cells, _compute_source_targets(cells, weights, volume, max_repeats)
        ),
        CELL_KEYS,
    )

    position = F.col("earlier") + F.row_number().over(
        Window.partitionBy(*CELL_KEYS).orderBy("tag")
    )
    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        DECIMAL_TYPE
    )
    running_total = F.col("position") * expected_copies + deterministic_uniform(
        "origin", F.lit(seed)
    ).cast(DECIMAL_TYPE)
    copies = (F.floor(running_total) - F.floor(running_total - expected_copies)).cast(
        "int"
    )
    mix_plan = docs_with_offsets.withColumn(
        "position", position.cast("decimal(16, 0)")
    ).withColumn("copies", copies)
    return mix_plan.select(
        *restore_column_names(docs, "size", "source_size", "target", "copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`plan_mix` specifies, in pseudo-random order."""
    mix_plan = plan_mix(
        docs.select("doc_id", "text", "source", pack_row()),
        weights,
        volume,
        max_repeats,
        seed,
    )
    sampled = mix_plan.select(
        "row", F.posexplode(F.array_repeat(F.lit(seed), "copies")).alias("copy", "seed")
    )
    return unpack_row(
        sampled.sortWithinPartitions(
            deterministic_uniform("row.doc_id", "row.text", "copy", "seed")
        )
    )


def _count_cells(keyed_docs: DataFrame) -> DataFrame:
    """Count the documents in each cell (``CELL_KEYS`` group), then range-partition the cells into roughly equal slices."""
    cell_counts = aggregate_by_key(keyed_docs, CELL_KEYS, n_docs="count(*)")
    return materialize(
        cell_counts.repartitionByRange(*CELL_KEYS).withColumn(
            "slice", F.spark_partition_id()
        )
    )


def _compute_source_targets(
    cells: DataFrame, weights: DataFrame, volume: float, max_repeats: int
) -> DataFrame:
    """Allocate words by water-filling until the budget is spent or all sources are capped. Only sums are collected."""
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_stats = aggregate_by_key(
        cells, ["origin"], source_size="sum(size * n_docs)"
    ).join(source_weights, "origin", "left")
    sources = materialize(
        source_stats.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * float(volume) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_words_per_weight,) = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "origin",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _with_cell_offsets(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each cell's source target and its offset ``earlier``, the number of preceding documents in that source."""

    def count_preceding_docs(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        return F.sum("n_docs").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col("n_docs")

    slice_keys = ["origin", "slice"]
    slice_counts = aggregate_by_key(cells, slice_keys, n_docs="sum(n_docs)")
    slice_offsets = slice_counts.select(
        *slice_keys, count_preceding_docs(["origin"], ["slice"]).alias("start")
    ).join(targets, "origin")
    cell_offset = F.col("start") + count_preceding_docs(slice_keys, ["size", "lane"])
    return cells.join(slice_offsets, slice_keys).select(
        *CELL_KEYS, "source_size", "target", cell_offset.alias("earlier")
    )
