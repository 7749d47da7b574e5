"""A text quality classifier trained by positive-unlabelled (PU) learning, so it needs no negative examples.

Training minimises the non-negative unbiased risk of Kiryo et al. (2017). This requires the class prior (the fraction
of good text), which is first estimated with the best-bin method of Garg et al. (2021).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import map_texts
from fleetledger.llm.frames import deterministic_uniform
from fleetledger.llm.lexicon import Lexicon
from fleetledger.llm.text_features import FEATURES, extract_text_features
from fleetledger.llm.training import Adam, collect_sample, sigmoid
from fleetledger.llm.vectors import as_list_array
from fleetledger.sources.folders import materialize

HIDDEN_UNITS = 16
TRAINING_STEPS = 400
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-3

# The PU risk gives no signal for defects rarer than the prior's estimation error. The first hidden unit is therefore
# initialised to detect letter sequences absent from trusted texts, activating at GIBBERISH_SPREADS standard
# deviations, and its weights decay towards that initialisation.
GIBBERISH_WEIGHT = 2.0
GIBBERISH_SPREADS = 4.0

# Lower bound on the standard deviation used for scaling, so that near-constant features are not amplified.
MIN_SPREAD = 0.05

# Number of score bins used to estimate the prior, and the failure probability of its confidence bound.
PRIOR_BINS = 1000
PRIOR_RISK = 0.1
PRIOR_RANGE = (0.01, 0.99)

# Maps the logits of the trusted and unlabelled texts to the loss gradient with respect to each.
LossGradients = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Network:
    """One hidden ReLU layer over standardised features. Each unit detects a defect and can only lower the logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    bias: np.ndarray

    def flaws(self, standardised: np.ndarray) -> np.ndarray:
        return np.maximum(standardised @ self.weights - self.thresholds, 0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.bias - self.flaws((features - self.centre) / self.spread).sum(axis=1)
        )

    def score(self, features: Column | str) -> Column:
        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_feature_matrix(batch)))

        return F.arrow_udf(predict_batch, "double")(features)


@dataclass(frozen=True)
class QualityModel:
    network: Network
    prior: float


def with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace ``features``: structural statistics of the full text and word statistics based on ``lexicon``.

    Materialize the result to train and score with a single pass over the texts.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return as_list_array(extract_text_features(texts, lexicon))

    return docs.withColumn(
        "features", map_texts("text", extract_features, "array<float>")
    )


def train_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    max_examples: int = 20_000,
) -> QualityModel:
    """Train a quality model on the ``features`` of trusted (positive) texts and an unlabelled corpus.

    Networks are fitted on at most ``max_examples`` distinct rows of each input. If omitted, ``prior`` (the fraction of
    good text in the corpus) is estimated from all distinct rows of both. Rows are deduplicated so that a heavily
    repeated text cannot dominate the corpus. If either input is empty, every text scores 0.5.
    """
    distinct_dfs = [
        materialize(df.select("features").distinct()) for df in (trusted, unlabelled)
    ]
    dfs_with_fold = [
        df.withColumn("half", deterministic_uniform("features", F.lit("half")) < 0.5)
        for df in distinct_dfs
    ]
    samples = [collect_sample(df, "features", max_examples) for df in dfs_with_fold]
    if prior is None:
        prior = _estimate_prior(dfs_with_fold, samples)
    good, mixed = (_to_feature_matrix(sample["features"]) for sample in samples)
    return QualityModel(
        fit_network(good, mixed, non_negative_risk_gradients(prior)), prior
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of good quality predicted from ``features``.

    Null, empty and very long texts are scored from their features like any other. Identical texts get the same score,
    and empty input produces empty output.
    """
    return docs.withColumn("score", model.network.score("features"))


def contrast_slopes(
    good: np.ndarray, mixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss gradients for trusted-vs-unlabelled classification, which ranks bad texts lowest."""
    return (sigmoid(good) - 1) / len(good), sigmoid(mixed) / len(mixed)


def non_negative_risk_gradients(prior: float) -> LossGradients:
    """Return the gradient function of the non-negative PU risk with logistic loss.

    The negative-class risk is the risk on unlabelled texts minus the prior-weighted contribution of positives. Its true
    value cannot be below zero, so when overfitting drives the estimate there, the step only performs ascent on it.
    """

    def compute_gradients(
        good: np.ndarray, mixed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_class_risk = (
            np.logaddexp(0, mixed).mean() - prior * np.logaddexp(0, good).mean()
        )
        if negative_class_risk < 0:
            return prior * sigmoid(good) / len(good), -sigmoid(mixed) / len(mixed)
        return np.full(len(good), -prior / len(good)), sigmoid(mixed) / len(mixed)

    return compute_gradients


def fit_network(
    good: np.ndarray, mixed: np.ndarray, loss_gradients: LossGradients
) -> Network:
    shape = (len(FEATURES), HIDDEN_UNITS)
    if not len(good) or not len(mixed):
        return Network(
            np.zeros(shape[0]),
            np.ones(shape[0]),
            np.zeros(shape),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
    centre = np.median(good, axis=0)
    scale = np.maximum(mixed.std(axis=0), MIN_SPREAD)
    init_weights = np.zeros(shape)
    thresholds = np.zeros(HIDDEN_UNITS)
    init_weights[FEATURES.index("trigram_surprise"), 0], thresholds[0] = (
        GIBBERISH_WEIGHT,
        GIBBERISH_WEIGHT * GIBBERISH_SPREADS,
    )
    weights = np.random.default_rng(0).normal(init_weights, 0.1)
    network = Network(centre, scale, weights, thresholds, np.zeros(1))
    inputs = (np.vstack((good, mixed)) - centre) / scale
    optimiser = Adam((network.weights, network.thresholds, network.bias), LEARNING_RATE)
    for _ in range(TRAINING_STEPS):
        activations = network.flaws(inputs)
        logit_grads = np.concatenate(
            loss_gradients(
                *np.split(network.bias - activations.sum(axis=1), [len(good)])
            )
        )
        unit_grads = logit_grads[:, None] * (activations > 0)
        optimiser.step(
            (
                WEIGHT_DECAY * (weights - init_weights) - inputs.T @ unit_grads,
                unit_grads.sum(axis=0),
                logit_grads.sum(),
            )
        )
    return network


def estimate_best_bin_prior(
    trusted_hist: np.ndarray, unlabelled_hist: np.ndarray
) -> float:
    """Estimate the class prior from two histograms of a score that ranks bad text low.

    Above a high enough threshold all text is good, so the corpus's tail fraction equals the prior times the trusted
    texts' tail fraction. The threshold that minimises the upper confidence bound on that ratio is used.
    """
    if not trusted_hist.any() or not unlabelled_hist.any():
        return 0.5
    trusted_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (trusted_hist, unlabelled_hist)
    )
    margin = sum(
        math.sqrt(math.log(4 / PRIOR_RISK) / (2 * counts.sum()))
        for counts in (trusted_hist, unlabelled_hist)
    )
    best_bin = np.argmax(trusted_tail / (unlabelled_tail + margin))
    return float(
        np.clip(unlabelled_tail[best_bin] / trusted_tail[best_bin], *PRIOR_RANGE)
    )


def _estimate_prior(dfs: Sequence[DataFrame], samples: Sequence[pa.Table]) -> float:
    """Estimate the prior, scoring each fold (``half``) with a network fitted on the other to avoid in-sample bias."""

    def fit_and_score(train_filter: pc.Expression) -> Column:
        good, mixed = (
            _to_feature_matrix(sample.filter(train_filter)["features"])
            for sample in samples
        )
        return fit_network(good, mixed, contrast_slopes).score("features")

    out_of_fold_score = F.when(
        F.col("half"), fit_and_score(~pc.field("half"))
    ).otherwise(fit_and_score(pc.field("half")))
    return estimate_best_bin_prior(*(_histogram(df, out_of_fold_score) for df in dfs))


def _histogram(df: DataFrame, score: Column) -> np.ndarray:
    counts = np.zeros(PRIOR_BINS + 1, np.int64)
    for bin_idx, count in (
        df.select(F.floor(score * PRIOR_BINS).alias("bin"))
        .groupBy("bin")
        .count()
        .collect()
    ):
        counts[bin_idx] = count
    return counts


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(features)
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .astype(np.float64)
    )
