"""Machine learning jobs that train on the audit logs and heartbeats."""

import logging
from datetime import datetime, timedelta

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from fleetledger.learning import anomalies, error_families, risk
from fleetledger.model import FEED_END, SNAPSHOT_AT
from fleetledger.sources.folders import materialize
from fleetledger.sources.store import Source, Store

log = logging.getLogger(__name__)

JOB_HORIZON = timedelta(days=7)
WORKER_HORIZON = timedelta(minutes=10)


def predict_job_failures(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cut: datetime = SNAPSHOT_AT - JOB_HORIZON,
    horizon: timedelta = JOB_HORIZON,
) -> DataFrame:
    """Predict each job's failure risk within ``horizon`` from history before ``cut``, and include the actual outcome."""
    store = Store(spark, source)
    examples = risk.build_job_examples(store.read("job_history"), cut, horizon)
    results = store.output(target, "predict_job_failures", cut=cut, horizon=horizon)
    return _write_forecast(
        results,
        examples,
        len(risk.JOB_FEATURES),
        outcome="failed",
        baseline="past_errors",
    )


def predict_worker_timeouts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cut: datetime = FEED_END - WORKER_HORIZON,
    horizon: timedelta = WORKER_HORIZON,
) -> DataFrame:
    """Predict each live worker's timeout risk within ``horizon`` from heartbeats before ``cut``."""
    store = Store(spark, source)
    examples = risk.build_worker_examples(store.read("heartbeats"), cut, horizon)
    results = store.output(target, "predict_worker_timeouts", cut=cut, horizon=horizon)
    return _write_forecast(
        results,
        examples,
        len(risk.WORKER_FEATURES),
        outcome="timed_out",
        baseline="past_timeouts",
    )


def _write_forecast(
    results: Store, examples: DataFrame, n_features: int, outcome: str, baseline: str
) -> DataFrame:
    """Fit and save ``model``, then write the saved model's predictions to ``risks`` and its metrics to ``quality``."""
    examples = materialize(examples)
    model_folder = results.folder.publish(
        "model", lambda path: risk.fit(examples, outcome, n_features).save(path)
    )
    results.write(
        risks=risk.score(
            GeneralizedLinearRegressionModel.load(model_folder.path), examples
        )
    )
    results.write(
        quality=risk.evaluate_predictions(results.read("risks"), outcome, baseline)
    )
    if log.isEnabledFor(logging.INFO):
        log.info("quality after the cut: %s", results.read("quality").first().asDict())
    return results.read("risks")


def group_error_texts(
    spark: SparkSession, source: Source, max_families: int = 30
) -> DataFrame:
    """Cluster error messages that differ only in names, paths and numbers into families."""
    return error_families.cluster_errors(
        Store(spark, source).read("job_history"), max_families
    )


def flag_abnormal_workers(
    spark: SparkSession, source: Source, threshold: float = 5.0
) -> DataFrame:
    """Rank all workers by their deviation from a learned baseline of heartbeat intervals, deaths and job errors."""
    store = Store(spark, source)
    profiles = anomalies.build_worker_profiles(
        *map(store.read, ("heartbeats", "worker_history", "job_history"))
    )
    return anomalies.rank_workers(profiles, threshold)
