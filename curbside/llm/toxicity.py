"""Toxicity scores from a linear classifier over character n-grams.

Features are the distinct hashed character n-grams of a text, each scaled by its
naive Bayes log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012), under
a logistic regression. The model is one array of weights, so scoring is a single
pass over the texts, without any shuffle.

Defined cases: a null or empty text has no features and scores the model's bias; a
text's score depends on nothing but the text, so repeated rows score alike; without
labelled rows of both classes the model scores every text 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 18


class NgramHasher:
    """Distinct hashed character n-grams of texts, one text at a time."""

    def __init__(self, buckets: int = BUCKETS):
        self.mask = np.uint32(buckets - 1)
        self._last = np.zeros(buckets, dtype=np.int32)

    def hashes(self, text: str | None) -> np.ndarray:
        """The bucket of every n-gram, repeats included."""
        codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
        hashes, rolling = [], codes * np.uint32(0x9E3779B1)
        for size in range(2, max(NGRAM_SIZES) + 1):
            if len(codes) < size:
                break
            rolling = rolling[:-1] * np.uint32(0x85EBCA6B) + codes[size - 1 :] * np.uint32(0x9E3779B1)
            if size in NGRAM_SIZES:
                mixed = rolling ^ (rolling >> np.uint32(15))
                mixed = mixed * np.uint32(0x2C1B3C6D)
                hashes.append((mixed ^ (mixed >> np.uint32(13))) & self.mask)
        if not hashes:
            return np.zeros(0, dtype=np.uint32)
        return np.concatenate(hashes)

    def features(self, text: str | None) -> np.ndarray:
        """The distinct buckets of a text."""
        found = self.hashes(text)
        # The last position written for a bucket marks its one representative.
        order = np.arange(len(found), dtype=np.int32)
        self._last[found] = order
        return found[self._last[found] == order]


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # per bucket: log-count ratio times fitted coefficient
    bias: float

    def score(self, features: np.ndarray) -> float:
        """Probability of a toxic text, from the distinct buckets of its n-grams."""
        margin = self.bias + float(self.weights[features].sum(dtype=np.float64))
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500))))


def fit(rows: list[np.ndarray], toxic: np.ndarray, *, buckets: int = BUCKETS, min_documents: int = 4,
        smoothing: float = 1.0, penalty: float = 1e-3, steps: int = 100,
        max_features: int = 20_000) -> ToxicityModel:
    """Fit on the feature arrays of labelled texts (``toxic``: 0 or 1 per row)."""
    toxic = np.asarray(toxic, dtype=np.float64)
    if len(rows) == 0 or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(buckets, dtype=np.float32), -50.0)
    # Row by row: only the n-grams that stay after selection are ever held together.
    in_toxic, in_all = np.zeros(buckets), np.zeros(buckets)
    for row, label in zip(rows, toxic):
        in_all[row] += 1
        if label:
            in_toxic[row] += 1
    p, q = in_toxic + smoothing, in_all - in_toxic + smoothing
    ratio = np.log(p / (toxic.sum() + 2 * smoothing)) - np.log(q / ((1 - toxic).sum() + 2 * smoothing))
    # Rare n-grams and those as common in either class carry no usable evidence.
    evidence = np.abs(ratio) * np.sqrt(in_all)
    evidence[in_all < min(min_documents, max(1, len(rows) // 50))] = 0.0
    least = np.partition(evidence, -max_features)[-max_features] if max_features < buckets else 0.0
    useful = (evidence > 0.0) & (evidence >= least)
    ratio = np.where(useful, ratio, 0.0)
    rows = [row[useful[row]] for row in rows]
    index = np.concatenate(rows).astype(np.int64)
    doc = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    values = ratio[index]
    # Logistic regression by accelerated gradient steps; both classes weigh the same.
    scale = max(1.0, float(np.sqrt(np.bincount(doc, weights=values**2, minlength=len(rows)).mean())))
    values = values / scale
    balance = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    weights, bias = np.zeros(buckets), 0.0
    ahead, ahead_bias = weights, bias
    largest = float(np.bincount(doc, weights=values**2, minlength=len(rows)).max()) + 1.0
    rate = 4.0 / min(largest, 50.0)
    for step in range(1, steps + 1):
        margin = np.bincount(doc, weights=ahead[index] * values, minlength=len(rows)) + ahead_bias
        error = (1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500))) - toxic) * balance
        gradient = np.bincount(index, weights=error[doc] * values, minlength=buckets) + penalty * ahead
        new, new_bias = ahead - rate * gradient, ahead_bias - rate * error.sum()
        momentum = (step - 1) / (step + 2)
        ahead, ahead_bias = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return ToxicityModel((weights * ratio / scale).astype(np.float32), float(bias))


def train(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", max_rows: int = 8_000) -> ToxicityModel:
    """Fit on labelled documents: all of them, or an even sample of ``max_rows`` by the hash of their id.

    The bound keeps the fit inside one task whatever the size of the corpus.
    """
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def fit_all(batches):
        hasher, rows, toxic = NgramHasher(), [], []
        for batch in batches:
            rows += [hasher.features(t) for t in batch.column("text").to_pylist()]
            toxic += batch.column("label").to_pylist()
        model = fit(rows, np.array(toxic, dtype=np.float64))
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    fitted = (
        texts.join(chosen, "id").select("text", "label").repartition(1)
        .mapInArrow(fit_all, "weights binary, bias double").collect()
    )
    if not fitted:
        return fit([], np.zeros(0))
    return ToxicityModel(np.frombuffer(bytes(fitted[0].weights), dtype=np.float32), fitted[0].bias)


def score_column(text, model: ToxicityModel):
    """A column with the score of ``text`` (0 to 1, higher: more likely toxic)."""
    hashers: list[NgramHasher] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not hashers:
            hashers.append(NgramHasher())
        return pd.Series([model.score(hashers[0].features(t)) for t in texts], dtype="float64")

    return score(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``(id, score, predicted)`` of every row; ``predicted`` is 1 from a score of 0.5."""
    return documents.select(
        F.col(id_column), score_column(F.col(text_column).cast("string"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, *, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text scores under 0.5, with their columns unchanged."""
    return documents.filter(score_column(F.col(text_column).cast("string"), model) < 0.5)
