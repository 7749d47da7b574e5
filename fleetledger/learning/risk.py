"""Prediction of job failures and worker timeouts.

Both models compute the same features at two points in time. The ``training`` rows are computed one horizon before the
cutoff, so their labels are known at the cutoff. The remaining rows are computed at the cutoff and used for scoring.
Counts are normalized to rates because the scoring rows cover a longer history than the training rows.
"""

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import interval_lit, timestamp_lit, seconds_between
from fleetledger.model import HOST, JOB, WORKER_TIMEOUT
from fleetledger.operators.heartbeats import compute_gaps
from fleetledger.scale.keyed import aggregate_by_key
from fleetledger.scale.timeline import Timeline, running_sum

REGULARIZATION = 1e-3
# Floating-point sums across partitions vary slightly between runs, so risks are rounded well above that noise.
RISK_DIGITS = 6

JOB_FEATURES = (
    "log1p(past_errors / (age + 1))",
    "past_errors > 0",
    "last.enabled",
    "last.running",
)
WORKER_FEATURES = ("log1p(past_timeouts / (age + 1))", "zeroifnull(jitter)")


def build_job_examples(
    job_history: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build error history and latest state features per job, labelled by whether it ``failed`` within the horizon."""
    events_df = job_history.where(F.col("ts") < timestamp_lit(cutoff + horizon))
    stats_df = aggregate_by_key(
        _explode_by_cutoff(events_df, cutoff, horizon),
        [*JOB, "training"],
        past_errors="count_if(past AND status = 'error')",
        failed="bool_or(NOT past AND status = 'error')",
        age="max(IF(past, age, NULL))",
        last="max(IF(past, struct(ts, id, enabled <> 0 AS enabled, status = 'running' AS running), NULL))",
    )
    return _with_features(stats_df.where("age IS NOT NULL"), JOB_FEATURES).drop(
        "age", "last"
    )


def build_worker_examples(
    heartbeats: DataFrame,
    cutoff: datetime,
    horizon: timedelta,
    timeout: timedelta = WORKER_TIMEOUT,
) -> DataFrame:
    """Build timeout and jitter features per live worker, labelled by whether it ``timed_out`` within the horizon."""
    gaps_df = _explode_by_cutoff(
        compute_gaps(heartbeats.where(F.col("ts") < timestamp_lit(cutoff + horizon))),
        cutoff,
        horizon,
    )
    flags = {
        "ends_silence": F.col("gap_s") > timeout.total_seconds(),
        "near_cut": F.expr("cut - ts") <= interval_lit(timeout),
        "near_end": F.expr("ts - cut") >= interval_lit(horizon - timeout),
    }
    stats_df = aggregate_by_key(
        gaps_df.withColumns(flags).selectExpr(
            "*", "IF(past AND NOT ends_silence, gap_s, NULL) AS usual_gap"
        ),
        [*HOST, "training"],
        past_timeouts="count_if(past AND ends_silence)",
        timed_out="count_if(NOT past AND ends_silence) > 0 OR NOT bool_or(near_end)",
        live="bool_or(past AND near_cut)",
        age="max(age)",
        jitter="stddev_pop(usual_gap) / (avg(usual_gap) + 1)",
    )
    return _with_features(stats_df.where("live"), WORKER_FEATURES).drop(
        "live", "age", "jitter"
    )


def _explode_by_cutoff(
    df: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Emit each row once per cutoff whose horizon ends after it, adding a ``past`` flag and its ``age`` in horizons."""
    exploded_df = df.selectExpr("*", "explode(array(true, false)) AS training")
    exploded_df = exploded_df.withColumn(
        "cut",
        F.when(F.col("training"), timestamp_lit(cutoff - horizon)).otherwise(
            timestamp_lit(cutoff)
        ),
    )
    time_cols = {
        "past": F.expr("ts < cut"),
        "age": seconds_between("ts", "cut") / horizon.total_seconds(),
    }
    return exploded_df.where(F.expr("ts - cut") < interval_lit(horizon)).withColumns(
        time_cols
    )


def _with_features(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    feature_exprs = ", ".join(f"CAST({feature} AS double)" for feature in features)
    return df.selectExpr("*", f"array({feature_exprs}) AS features")


def fit(
    examples: DataFrame, label_col: str, n_features: int
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression model on the training rows."""
    train_df = examples.where("training").selectExpr(
        "features", f"CAST({label_col} AS double) AS label"
    )
    # Add one all-zero example per class to keep the fit finite when the training data is empty or has a single class.
    labels_df = examples.sparkSession.range(2, numPartitions=1)
    prior_df = labels_df.selectExpr(
        f"array_repeat(0D, {n_features:d}) AS features", "CAST(id AS double) AS label"
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, predictionCol="risk"
    )
    return estimator.fit(
        train_df.unionByName(prior_df).withColumn(
            "features", array_to_vector("features")
        )
    )


def score(model: GeneralizedLinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Return the non-training rows with a predicted ``risk`` between 0 and 1."""
    scoring_df = examples.where("NOT training").withColumn(
        "features", array_to_vector("features")
    )
    return (
        model.transform(scoring_df)
        .withColumn("risk", F.round("risk", RISK_DIGITS))
        .drop("training", "features")
    )


def evaluate_predictions(
    predictions: DataFrame, label_col: str, baseline_col: str
) -> DataFrame:
    """Return a single row with calibration metrics and the ROC AUC of both the model and a count-based baseline."""
    scores_df = predictions.selectExpr(
        label_col,
        f"stack(2, true, risk, false, double({baseline_col})) AS (learned, score)",
    )
    counts_df = aggregate_by_key(
        scores_df,
        ["learned", "score"],
        hits=f"count_if({label_col})",
        misses=f"count_if(NOT {label_col})",
    )
    cumulative_df = (
        Timeline.of(counts_df, ["learned"], ["score"])
        .scan(misses_so_far=running_sum("misses"))
        .rows
    )
    # AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as half.
    auc_expr = "try_divide(sum(hits * (misses_so_far - misses / 2)), double(sum(hits)) * sum(misses))"
    totals_df = aggregate_by_key(
        cumulative_df,
        ["learned"],
        area=auc_expr,
        n="sum(hits + misses)",
        n_hits="sum(hits)",
        mass="sum(score * (hits + misses))",
    )
    return aggregate_by_key(
        totals_df,
        [],
        n_scored="zeroifnull(max(n))",
        share="max(n_hits / n)",
        mean_risk="max(IF(learned, mass / n, NULL))",
        auc="max(IF(learned, area, NULL))",
        baseline_auc="max(IF(learned, NULL, area))",
    )
