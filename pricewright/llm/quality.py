"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted examples.

The class prior, the fraction of high-quality text in the corpus, is estimated first (Garg et al.,
"Mixture Proportion Estimation and PU Learning", 2021). Given the prior, the negative-class risk can
be inferred from the loss on the corpus and on the trusted examples. Training minimises the total
risk with that term clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator", 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.llm.tables import bounded_sample, staged
from pricewright.llm.text_signals import RATE_NAMES, signal_matrix, text_signals

# Rates are noisy for texts of about this many words or fewer, so shrink them towards the centre.
SHRINKAGE_WORDS = 20
# Thresholds, in standard deviations, above which a deviation from the trusted texts contributes.
TOLERANCES = (1.0, 3.0)
MIN_DEVIATION = 0.01
STEPS = 400
STEP_SIZE = 0.5
MOMENTUM = 0.9
WEIGHT_DECAY = 1e-3
SCORE_BINS = 1000
PRIOR_ERROR_PROBABILITY = 0.1

# Maps the trusted and unlabelled scores to the risk gradients with respect to their logits.
GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on the deviations of a text's rates from those of the trusted texts."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, signals: np.ndarray) -> np.ndarray:
        """Build the feature matrix: an intercept and log-scaled deviations above each tolerance."""
        n_words, rates = signals[:, :1], signals[:, 1:]
        deviations = (rates - self.centre) * _reliability(n_words) / self.spread
        excess = [
            sign * deviations - tolerance
            for sign in (1, -1)
            for tolerance in TOLERANCES
        ]
        return np.hstack(
            [np.ones_like(n_words), np.log1p(np.maximum(np.hstack(excess), 0))]
        )

    def predict(self, signals: np.ndarray) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        logits = (self.features(signals) * self.weights).sum(axis=1)
        return np.where(signals[:, 0] > 0, _sigmoid(logits), 0.0)

    def score(self, signals: Column) -> Column:
        """Apply ``predict`` to a column of ``text_signals``."""
        predict_udf = F.arrow_udf(
            lambda batch: pa.array(self.predict(signal_matrix(batch))), "double"
        )
        return predict_udf(signals)


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    sample_size: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

    The ``id_col`` of ``trusted_ids`` lists known high-quality documents; null, duplicate and
    unknown ids are ignored. A score depends only on the full text, so null ids, duplicate rows and
    other columns do not affect it. Null and blank texts score 0. Without any trusted text the model
    cannot be trained, and all other texts score 0.5. Empty input produces empty output.
    """
    signals = compute_document_signals(docs, id_col, text_col)
    model = fit_quality_model(signals, trusted_ids.select(column(id_col)), sample_size)
    return signals.select("doc_id", model.score(F.col("signals")).alias("score"))


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    min_score: float,
    sample_size: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, preserving all columns.

    The filter recomputes the signals, which is cheaper than a shuffle join of texts and scores.
    """
    signals = compute_document_signals(docs, id_col, text_col)
    model = fit_quality_model(signals, trusted_ids.select(column(id_col)), sample_size)
    return docs.filter(model.score(text_signals(column(text_col))) >= min_score)


def compute_document_signals(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Materialize and return ``doc_id`` and ``signals`` for every row."""
    signals = text_signals(column(text_col)).alias("signals")
    return staged(docs.select(column(id_col).alias("doc_id"), signals), "text-signals")


def fit_quality_model(
    signals: DataFrame, trusted_ids: DataFrame, sample_size: int
) -> QualityModel:
    """Fit the model on trusted and unlabelled samples of at most ``sample_size`` texts each.

    The class prior is estimated from the scores of all texts.
    """
    non_empty_signals = signals.filter(F.col("signals")[0] > 0)
    trusted_signals = non_empty_signals.join(
        trusted_ids.toDF("doc_id"), "doc_id", "left_semi"
    )
    trusted, unlabelled = (
        signal_matrix(
            bounded_sample(df, sample_size, "doc_id", "signals").toArrow()["signals"]
        )
        for df in (trusted_signals, non_empty_signals)
    )
    weights = np.zeros(1 + 2 * len(TOLERANCES) * len(RATE_NAMES))
    if not len(trusted) or not len(unlabelled):
        return QualityModel(
            np.zeros(len(RATE_NAMES)), np.ones(len(RATE_NAMES)), weights, prior=0.5
        )

    centre = np.median(trusted[:, 1:], axis=0)
    spread = np.std((trusted[:, 1:] - centre) * _reliability(trusted[:, :1]), axis=0)
    model = QualityModel(centre, spread + MIN_DEVIATION, weights, prior=0.5)
    features = model.features(trusted), model.features(unlabelled)
    ranker = replace(model, weights=_minimise(_balanced_log_loss_gradients, *features))
    prior = estimate_prior(
        ranker.predict(trusted), _score_histogram(non_empty_signals, ranker)
    )
    return replace(
        model, weights=_minimise(non_negative_risk(prior), *features), prior=prior
    )


def estimate_prior(trusted_scores: np.ndarray, histogram: np.ndarray) -> float:
    """Estimate the positive class prior from the score histogram of the whole corpus.

    At a threshold that almost no negatives exceed, the ratio of the corpus tail fraction to the
    trusted tail fraction approximates the prior. The threshold is chosen to minimise the upper
    confidence bound of that ratio.
    """
    trusted_histogram = np.bincount(
        (trusted_scores * SCORE_BINS).astype(int), minlength=len(histogram)
    )
    trusted_tail, corpus_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (trusted_histogram, histogram)
    )
    sizes = np.array([trusted_histogram.sum(), histogram.sum()])
    error_margin = np.sqrt(np.log(4 / PRIOR_ERROR_PROBABILITY) / (2 * sizes)).sum()
    trusted_tail, corpus_tail = (
        trusted_tail[trusted_tail > 0],
        corpus_tail[trusted_tail > 0],
    )
    threshold_index = np.argmin((corpus_tail + error_margin) / trusted_tail)
    return float(min(1.0, corpus_tail[threshold_index] / trusted_tail[threshold_index]))


def non_negative_risk(prior: float) -> GradientFn:
    """Return the log-loss gradient function for ``prior * positive risk + max(0, negative risk)``."""

    def compute_gradients(
        trusted: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_risk = prior * np.log1p(-trusted).mean() - np.log1p(-unlabelled).mean()
        is_unclamped = float(negative_risk >= 0)
        trusted_grad = prior * (trusted - 1 - is_unclamped * trusted) / len(trusted)
        return trusted_grad, is_unclamped * unlabelled / len(unlabelled)

    return compute_gradients


def _balanced_log_loss_gradients(
    trusted: np.ndarray, rest: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (trusted - 1) / (2 * len(trusted)), rest / (2 * len(rest))


def _minimise(
    gradient_fn: GradientFn, trusted: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit the weights by projected gradient descent with momentum.

    All weights except the intercept are kept non-positive, so deviations never raise a score.
    """
    weights, velocity = np.zeros((2, trusted.shape[1]))
    for step in range(STEPS):
        scores = _sigmoid(trusted @ weights), _sigmoid(unlabelled @ weights)
        trusted_grad, unlabelled_grad = gradient_fn(*scores)
        gradient = (
            trusted_grad @ trusted
            + unlabelled_grad @ unlabelled
            + WEIGHT_DECAY * weights
        )
        velocity = MOMENTUM * velocity - STEP_SIZE * (1 - step / STEPS) * gradient
        weights += velocity
        weights[1:] = np.minimum(weights[1:], 0)
    return weights


def _score_histogram(signals: DataFrame, model: QualityModel) -> np.ndarray:
    bins = signals.select(
        F.floor(model.score(F.col("signals")) * SCORE_BINS).alias("bin")
    )
    counts = dict(bins.groupBy("bin").count().collect())
    return np.array([counts.get(bin_index, 0) for bin_index in range(SCORE_BINS + 1)])


def _reliability(n_words: np.ndarray) -> np.ndarray:
    return np.sqrt(n_words / (n_words + SHRINKAGE_WORDS))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
