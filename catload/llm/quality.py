"""Document quality scores learned from preferences between documents.

A labelled document of good quality is preferred to one of poor quality. As in
the Bradley-Terry model, the chance that document a is preferred to b is the
logistic function of score(a) - score(b), and a score is a weighted sum of
features of the text. The weights therefore come from logistic loss on feature
differences of preference pairs. Which scores count as good is decided by a
quantile of the labelled documents' scores: the one that misplaces the fewest.

Features describe the text alone: shares of character kinds and of every ASCII
punctuation mark, word lengths, and how much of the text repeats itself. The
weights are fitted on at most ``max_labelled`` labelled documents; only their
feature vectors reach the driver. Scoring reads every text once, whole.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catload.sources.tables import read_table

MAX_LABELLED = 20_000
PAIRS_PER_DOCUMENT = 8
MAX_PAIRS = 100_000
RIDGE = 1e-3
KINDS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n", *string.punctuation)
N_FEATURES = len(KINDS) + 8


class QualityModel(NamedTuple):
    """Weights over standardised features, and the score from which a text is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights


def text_features(text: str | None) -> np.ndarray:
    """Feature vector of one whole text; NULL counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    shares = [counts[list(kind.encode())].sum() / max(1, len(data)) for kind in KINDS]
    marked = sum(w[-1:].isascii() and not w[-1:].isalnum() for w in words)
    return np.array([
        *np.sqrt(shares),
        np.log1p(len(words)),
        np.log1p(len(data) / n_words),
        marked / n_words,
        sum(map(bytes.isupper, words)) / n_words,
        len(set(words)) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        len(set(lines)) / n_lines,
        np.log1p(n_words / n_lines),
    ])


def fit_preferences(features: np.ndarray, good: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit the weights on pairs of one good and one poor document. With labels
    of one kind only there is no preference: every score is then zero, and all
    texts get the verdict of that kind."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = (features - mean) / scale
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return QualityModel(mean, scale, np.zeros(x.shape[1]), 0.0 if len(better) else 1.0)
    rng = np.random.default_rng(seed)
    n_pairs = min(MAX_PAIRS, PAIRS_PER_DOCUMENT * len(x))
    difference = x[rng.choice(better, n_pairs)] - x[rng.choice(worse, n_pairs)]
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the mean logistic loss with a ridge
        p = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        gradient = RIDGE * weights - difference.T @ p / n_pairs
        curvature = (difference * (p * (1 - p))[:, None]).T @ difference / n_pairs + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    scores = x @ weights
    cuts = np.quantile(scores, np.linspace(0, 1, 1001))
    poor_above = len(worse) - np.searchsorted(np.sort(scores[worse]), cuts)
    good_below = np.searchsorted(np.sort(scores[better]), cuts)
    errors = poor_above + good_below
    return QualityModel(mean, scale, weights, float(np.median(cuts[errors == errors.min()])))


def held_out(doc_id: Column) -> Column:
    """Documents kept apart from learning: a third of all, by their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel | None:
    """Learn from ``labels`` (doc_id, quality 0 or 1) on the texts of ``docs``.

    Held-out documents and NULL labels are never used. Beyond
    ``max_labelled`` labels, those with the least hash of doc_id are taken.
    Without any label there is no model."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features, na_action=None)

    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(features("text").alias("x"), "quality")
    sample = rows.orderBy("quality", "x").toPandas()
    if sample.empty:
        return None
    return fit_preferences(np.stack(sample["x"].to_numpy()), sample["quality"].to_numpy() == 1)


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """0 to 1, at least 0.5 where the model calls the text good; 0.5 without a model."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or texts.empty:
            return pd.Series(0.5, index=texts.index)
        x = np.stack([text_features(t) for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(model.scores(x) - model.threshold, -30, 30))))

    return score(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents``: doc_id, held_out, score, predicted."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with their columns."""
    return docs.where(quality_score(F.col("text"), fit_quality(docs, labels)) >= 0.5)
