"""Anomaly detection that ranks workers by their deviation from the fleet baseline.

The baseline for each feature is a median and a scale, both estimated from quantiles to be robust to outliers. Each
feature is standardized to a robust z-score, and a worker's anomaly score is the Euclidean norm of its z-scores.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.model import HOST, WORKER_TIMEOUT
from fleetledger.operators.heartbeats import compute_gaps
from fleetledger.operators.worker_activity import find_deaths
from fleetledger.scale.keyed import union_by_name, aggregate_by_key
from fleetledger.scale.numbering import number_rows
from fleetledger.sources.folders import materialize

# Maps each feature to its SQL expression and a minimum scale, which applies when there is almost no variance across
# workers. Counts and durations are log-transformed.
ANOMALY_FEATURES = {
    "ping_interval": ("ln(mean_gap_s)", 0.25),
    "ping_jitter": ("log1p(jitter)", 0.1),
    "timeouts": ("log1p(n_timeouts)", 0.4),
    "deaths": ("log1p(n_deaths)", 0.4),
    "job_errors": ("log1p(n_job_errors)", 0.4),
}

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
NORMAL_INTERDECILE_RANGE = 2.563
QUANTILE_ERROR = 1e-4


def build_worker_profiles(
    heartbeats: DataFrame, worker_history: DataFrame, job_history: DataFrame
) -> DataFrame:
    """Aggregate heartbeat statistics, deaths and job errors for every worker in any of the three tables."""
    is_timeout = f"gap_s > {WORKER_TIMEOUT.total_seconds()}D"
    heartbeat_stats_df = aggregate_by_key(
        compute_gaps(heartbeats).selectExpr(
            "*", f"IF({is_timeout}, NULL, gap_s) AS usual_gap"
        ),
        HOST,
        n_beats="count(*)",
        mean_gap_s="avg(usual_gap)",
        jitter="stddev_pop(usual_gap) / avg(usual_gap)",
        n_timeouts=f"count_if({is_timeout})",
    )
    events_df = union_by_name(
        worker_history.selectExpr("cluster_id", "name AS worker"),
        find_deaths(worker_history).selectExpr(
            "cluster_id", "name AS worker", "true AS died"
        ),
        job_history.where("worker <> ''").selectExpr(
            *HOST, "status = 'error' AS failed"
        ),
    )
    failure_counts_df = aggregate_by_key(
        events_df, HOST, n_deaths="count_if(died)", n_job_errors="count_if(failed)"
    )
    return heartbeat_stats_df.join(failure_counts_df, list(HOST), "full").fillna(
        0, ["n_beats", "n_timeouts", "n_deaths", "n_job_errors"]
    )


def rank_workers(profiles: DataFrame, threshold: float) -> DataFrame:
    """Add ``score``, its top feature ``main_trait``, ``abnormal`` (above ``threshold``) and 1-based rank ``place``."""
    features_df = materialize(
        profiles.withColumns(
            {feature: F.expr(expr) for feature, (expr, _) in ANOMALY_FEATURES.items()}
        )
    )
    z_scores = {}
    for feature, quantiles in zip(
        ANOMALY_FEATURES,
        features_df.approxQuantile(
            list(ANOMALY_FEATURES), [0.1, 0.5, 0.9], QUANTILE_ERROR
        ),
    ):
        p10, median, p90 = quantiles or (0.0, 0.0, 0.0)
        scale = max(
            (p90 - p10) / NORMAL_INTERDECILE_RANGE, ANOMALY_FEATURES[feature][1]
        )
        z_scores[feature] = F.zeroifnull(F.abs(F.expr(feature) - median) / scale)
    feature_structs = ", ".join(
        f"struct({feature} AS size, '{feature}' AS trait)"
        for feature in ANOMALY_FEATURES
    )
    scored_df = features_df.withColumns(z_scores).selectExpr(
        *profiles.columns,
        f"round(sqrt({' + '.join(f'{feature} * {feature}' for feature in ANOMALY_FEATURES)}), 4) AS score",
        f"greatest({feature_structs}).trait AS main_trait",
    )
    return number_rows(
        scored_df.withColumn("abnormal", F.col("score") > threshold),
        [F.expr("-score"), *HOST],
        "place",
    )
