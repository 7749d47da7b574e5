"""Shared classifier training utilities: bounded sampling, activation functions and the Adam optimizer."""

import logging
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import clean_text
from fleetledger.llm.frames import deterministic_uniform
from fleetledger.sources.folders import materialize

log = logging.getLogger(__name__)

# Oversample by this many rows when prefiltering, so even very small samples reach their target size.
SPARE_ROWS = 100


def fingerprint() -> list[Column]:
    """Return the ``text_hash`` and ``n_bytes`` columns used in place of the full text during sampling."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("n_bytes")]


def sample_examples(
    labelled: DataFrame,
    docs: DataFrame,
    max_examples: int,
    max_bytes: int,
    max_classes: int = 2,
) -> tuple[pa.Array, list]:
    """Return a stratified sample of full texts from ``docs``, along with their labels.

    ``labelled`` must have a ``label`` and the :func:`fingerprint` columns. It is deduplicated before counting, so
    duplicates cannot skew the class balance. ``max_examples`` and ``max_bytes`` are split evenly across classes, and
    any budget unused by a small class is redistributed. Each class selects texts in hash order, independent of
    partitioning, and skips those exceeding its remaining byte budget. If none fits, the shortest is selected anyway.
    Only the ``max_classes`` largest classes are sampled.
    """
    deduped = materialize(labelled.select("label", "text_hash", "n_bytes").distinct())
    class_counts = (
        deduped.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_classes + 1)
        .toArrow()
    )
    if not len(class_counts):
        return pa.array([], pa.string()), []
    if len(class_counts) > max_classes:
        log.warning(
            "only the %d labels with the most distinct texts are learned", max_classes
        )
    classes = class_counts[:max_classes][::-1]
    sizes, quotas = classes["count"].to_numpy(), []
    for i, size in enumerate(sizes):
        quotas.append(
            min(size, max(1, (max_examples - sum(quotas)) // (len(sizes) - i)))
        )

    spark = docs.sparkSession
    sample_key = deterministic_uniform("text_hash").alias("lot")
    rates = spark.createDataFrame(
        classes.append_column("cut", [(2 * np.array(quotas) + SPARE_ROWS) / sizes])
    )
    pool = (
        deduped.join(F.broadcast(rates), "label")
        .where(sample_key < F.col("cut"))
        .select(*deduped.columns, sample_key)
    )
    selected = _apply_byte_budget(
        pool.toArrow(), dict(zip(classes["label"].to_pylist(), quotas)), max_bytes
    )
    texts = docs.select("text", *fingerprint()).drop("n_bytes")
    sampled_docs = texts.join(F.broadcast(spark.createDataFrame(selected)), "text_hash")
    examples = (
        sampled_docs.select("lot", "label", clean_text("text").alias("text"))
        .distinct()
        .toArrow()
    )
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    return examples["text"].combine_chunks(), examples["label"].to_pylist()


def _apply_byte_budget(candidates: pa.Table, quotas: dict, max_bytes: int) -> pa.Table:
    """Select candidates within each class's row quota and byte budget, starting with the smallest class."""
    rows_by_label, selected = defaultdict(list), []
    for row in candidates.sort_by("lot").to_pylist():
        rows_by_label[row["label"]].append(row)
    for i, (label, quota) in enumerate(quotas.items()):
        class_sample, byte_budget = [], max_bytes // (len(quotas) - i)
        for row in rows_by_label[label]:
            if len(class_sample) < quota and row["n_bytes"] <= byte_budget:
                class_sample.append(row)
                byte_budget -= row["n_bytes"]
        max_bytes -= sum(row["n_bytes"] for row in class_sample)
        selected += class_sample or [
            min(rows_by_label[label], key=lambda row: row["n_bytes"])
        ]
    return pa.Table.from_pylist(selected, candidates.schema)


def collect_sample(df: DataFrame, key: str, max_rows: int) -> pa.Table:
    """Collect the ``max_rows`` rows of a materialized table with the smallest hash of ``key``, which should be unique.

    The table is first filtered to about twice that many rows. Otherwise every partition would send its own top
    ``max_rows`` rows to a single task.
    """
    sample_key = deterministic_uniform(key)
    return (
        df.where(sample_key * df.count() < 2 * max_rows + SPARE_ROWS)
        .orderBy(sample_key)
        .limit(max_rows)
        .toArrow()
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer (Kingma and Ba) with the default decay rates. Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, grad, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
