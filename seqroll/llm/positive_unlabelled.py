"""A quality classifier learned from trusted positives and unlabelled text alone.

Some of the unlabelled texts are good too.  Given their share, the class prior,
the error on the bad ones can be estimated without a single bad example; the
estimate is kept from falling below zero, where it would reward overfitting
(the non-negative unbiased risk).  The prior itself is estimated from the part
of the unlabelled texts that looks most like the positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.llm.hashing import shingle_hashes, texts, word_hashes
from seqroll.sources.tables import table_path

# The classifier is fitted on about this many positives and as many unlabelled texts at most.
FIT_ROWS = 20_000
BINS = 12
STEPS = 400
THRESHOLD = 0.7


def text_features(text: bytes) -> np.ndarray:
    """Measures of a whole text, each about its form rather than its length, but for the first."""
    words = word_hashes(text)
    n = max(len(words), 1)
    codes = np.bincount(np.frombuffer(text, np.uint8), minlength=256) if text else np.zeros(256, np.int64)
    upper, lower = codes[65:91].sum(), codes[97:123].sum()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = [1 - len(np.unique(s)) / max(len(s), 1) for s in (words, shingle_hashes(words, 3), shingle_hashes(words, 8))]
    return np.array([
        np.log1p(len(words)), len(text) / n, upper / max(upper + lower, 1), codes[48:58].sum() / n,
        codes[list(b"#*$%&|<>=_{}[]~^")].sum() / n, codes[list(b"!?")].sum() / n, codes[list(b".,;:")].sum() / n,
        codes[10] / n, 1 - len(set(lines)) / max(len(lines), 1), *repeats,
        float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0])


@dataclass(frozen=True)
class QualityModel:
    """Each measure falls into a bin with a weight of its own; the weights add up to log odds."""

    edges: np.ndarray       # measure by edge
    weights: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(_one_hot(features, self.edges) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _one_hot(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    width = edges.shape[1] + 1
    out = np.zeros((len(features), width * len(edges) + 1), np.float32)
    out[:, -1] = 1
    for k, limits in enumerate(edges):
        out[np.arange(len(features)), k * width + np.searchsorted(limits, features[:, k], side="left")] = 1
    return out


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> np.ndarray:
    """Weights of least risk; without a prior, those that tell positives from unlabelled rows."""
    weights = np.zeros(positive.shape[1], np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p, u = _sigmoid(positive @ weights), _sigmoid(unlabelled @ weights)
        as_good = -((1 - p) @ positive) / len(positive)
        as_bad, all_bad = (p @ positive) / len(positive), (u @ unlabelled) / len(unlabelled)
        if prior is None:
            slope = as_good + all_bad
        else:
            bad_risk = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
            # Below zero, step back up on the negative part only.
            slope = prior * as_good + all_bad - prior * as_bad if bad_risk >= 0 else prior * as_bad - all_bad
        slope = slope + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        move = (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights = (weights - 0.05 * move).astype(np.float32)
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled rows, from the scores of both.

    Above any threshold the unlabelled rows hold at least `share` times as many as
    the positives do; where this bound is tightest, hardly any bad row is left.
    """
    cuts = np.quantile(positive, np.linspace(0.02, 0.5, 49))
    above_p, above_u = ((s[None, :] >= cuts[:, None]).mean(1) for s in (positive, unlabelled))
    slack = np.sqrt(above_u * (1 - above_u) / len(unlabelled)) + np.sqrt(above_p * (1 - above_p) / len(positive))
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def train_quality_model(positive: DataFrame, unlabelled: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on about `fit_rows` texts of each kind, or all if there are fewer, drawn by hash so that reruns agree.

    If either kind has no text there is nothing to learn, and the model gives every text 0.5.
    """
    def measure(rows: DataFrame) -> np.ndarray:
        chance = F.xxhash64(F.lit("fit"), "doc_id") / F.lit(2.0 ** 64) + 0.5
        chosen = rows.where(chance <= fit_rows / max(rows.select("doc_id").count(), 1))
        found = document_features(chosen).toPandas()["features"]
        # In random order, since the fit takes every other row.
        return np.random.default_rng(0).permutation(np.array(found.to_list()))

    good, mixed = measure(positive), measure(unlabelled)
    if not len(good) or not len(mixed):
        n_features = len(text_features(b""))
        return QualityModel(np.empty((n_features, 0)), np.zeros(n_features + 1, np.float32), 0.5)
    edges = np.quantile(np.concatenate([good, mixed]), np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    p, u = _one_hot(good, edges), _one_hot(mixed, edges)
    # Half of the rows tell the kinds apart, the other half shows how far they overlap.
    rough = _fit(p[::2], u[::2], None)
    prior = estimate_prior(p[1::2] @ rough, u[1::2] @ rough) if min(len(p), len(u)) > 1 else 0.5
    return QualityModel(edges, _fit(p, u, prior), prior)


def document_features(docs: DataFrame) -> DataFrame:
    """The `features` of each text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text) for text in texts(batch["text"])]
            yield pa.RecordBatch.from_pydict({"features": pa.array(rows, pa.list_(pa.float64()))})

    return docs.select("text").mapInArrow(measure, "features array<double>")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for each row of `docs`.

    A null text scores as an empty one.  Equal texts score equally.  Long texts are read whole.  Other
    columns are left out, and an empty table stays empty.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = np.stack([text_features(text) for text in texts(batch["text"])])
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(model.scores(features), pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document of the `documents` table.

    Positives are documents labelled 1, unlabelled ones those without a label;
    neither includes documents whose crc32(doc_id) leaves 2 modulo 4, on which
    `held_out` lets the scores be tested.
    """
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    usable = docs.select("doc_id", "text").where(~held_out)
    labels = labels.where(~held_out)
    model = train_quality_model(usable.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi"),
                                usable.join(labels.select("doc_id"), "doc_id", "left_anti"))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
