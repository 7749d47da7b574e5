"""Find the most frequent errors across the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.texts import error_signature
from fleetledger.model import JOB
from fleetledger.scale.keyed import aggregate_by_key
from fleetledger.scale.numbering import number_rows

# Partial sketches are merged into this many groups before the final merge, so no task merges one per input split.
SKETCH_GROUPS = 256


def rank_error_signatures(job_history: DataFrame) -> DataFrame:
    """Group failures by error signature (the masked message) and rank them in ``place``, most frequent first."""
    failures = job_history.where("status = 'error'").withColumn(
        "signature", error_signature("error")
    )
    by_job = aggregate_by_key(
        failures,
        ["signature", *JOB],
        n="count(*)",
        first="min(ts)",
        last="max(ts)",
        sample="min(struct(id, error))",
    )
    totals = aggregate_by_key(
        by_job,
        ["signature"],
        n_rows="sum(n)",
        n_jobs="count(*)",
        n_clusters="count(DISTINCT cluster_id)",
        first_ts="min(first)",
        last_ts="max(last)",
        example="min(sample).error",
    )
    ranked = number_rows(totals, [F.expr("-n_rows"), "signature"], "place")
    return ranked.selectExpr("signature", "place", "* EXCEPT (signature, place)")


def find_frequent_errors(job_history: DataFrame, share: float) -> DataFrame:
    """Find the messages that make up at least ``share`` of all error rows, in one pass using frequent-items sketches.

    Messages below half that share are never returned, and ``est_rows`` is off by less than a quarter of it. Shuffle
    size depends only on ``share``, not on the number of distinct messages.
    """
    max_items_tracked = int(16 / share)
    errors = job_history.where("error IS NOT NULL").withColumn(
        "part", F.spark_partition_id() % SKETCH_GROUPS
    )
    partial_sketches = aggregate_by_key(
        errors,
        ["part"],
        n="count(*)",
        sketch=f"approx_top_k_accumulate(error, {max_items_tracked})",
    )
    # Group by a constant key: Spark cannot merge zero sketches, which a global aggregate would try on an empty partition.
    keyed_sketches = partial_sketches.selectExpr("*", "true AS fleet")
    merged = aggregate_by_key(
        keyed_sketches,
        ["fleet"],
        n_total="sum(n)",
        sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    top_k = f"approx_top_k_estimate(sketch, {int(2 / share)})"
    estimates = merged.selectExpr(f"inline({top_k}) AS (error, est_rows)", "n_total")
    return estimates.where(F.col("est_rows") >= F.col("n_total") * (0.75 * share))
