"""Toxicity scores from a linear classifier over character n-grams.

Every text becomes the set of its hashed character n-grams. Each n-gram is scaled by
its naive Bayes log-count ratio between toxic and clean training texts, and a
logistic regression is fitted on the scaled features. Scoring needs only the text
and one weight per bucket, so it is a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cairn.llm.linking import stored
from cairn.llm.words import mix

SIZES = (4, 5)
BITS = 18
TRAINING_ROWS = 8_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(text: str | None, sizes: tuple[int, ...] = SIZES, bits: int = BITS) -> np.ndarray:
    """Buckets of the distinct character n-grams of a text, lower-cased, with non-letters as one space."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    letters = (codes >= 97) & (codes <= 122) | (codes >= 170)
    first = np.concatenate([[True], letters[:-1]])
    codes = np.where(letters, codes, 32)[letters | first].astype(np.uint64)
    parts = []
    for size in sizes:
        n = len(codes) - size + 1
        if n > 0:
            value = np.full(n, size, np.uint64)
            for j in range(size):
                value = value * _BASE + codes[j:j + n]
            parts.append((mix(value) >> np.uint64(64 - bits)).astype(np.int64))
    if not parts:
        return np.zeros(0, np.int64)
    found = np.concatenate(parts)
    last = np.empty(1 << bits, np.int32)  # only the entries written here are read
    index = np.arange(len(found), dtype=np.int32)
    last[found] = index
    return found[last[found] == index]


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram bucket and an intercept: a bounded object that tasks can carry."""

    weights: np.ndarray
    intercept: float
    sizes: tuple[int, ...] = SIZES
    bits: int = BITS

    def score(self, text: str | None) -> float:
        margin = self.intercept + self.weights[ngram_buckets(text, self.sizes, self.bits)].sum()
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def _logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, size: int,
              penalty: float, steps: int = 60) -> np.ndarray:
    """Weights and intercept of a ridge-penalized logistic regression on sparse rows, by L-BFGS."""
    def loss(w):
        margin = np.bincount(rows, w[columns] * values, len(labels)) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels
        slope = np.bincount(columns, error[rows] * values, size + 1) / len(labels) + penalty * w
        slope[-1] = error.mean()
        return np.logaddexp(0, np.where(labels > 0, -margin, margin)).mean() + penalty / 2 * (w[:-1] @ w[:-1]), slope

    weights = np.zeros(size + 1)
    value, slope = loss(weights)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, used = slope.copy(), []
        for moved, turned in reversed(past):
            used.append((moved @ direction) / (turned @ moved))
            direction -= used[-1] * turned
        direction *= (past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1]) if past else 1 / max(1e-12, np.abs(slope).sum())
        for (moved, turned), a in zip(past, reversed(used)):
            direction += moved * (a - (turned @ direction) / (turned @ moved))
        length = 1.0
        new_value, new_slope = loss(weights - direction)
        while new_value > value - 1e-4 * length * (slope @ direction) and length > 1e-8:
            length /= 2
            new_value, new_slope = loss(weights - length * direction)
        moved, turned = -length * direction, new_slope - slope
        if moved @ turned > 0:
            past = [*past[-7:], (moved, turned)]
        done = value - new_value < 1e-6 * value
        weights, value, slope = weights + moved, new_value, new_slope
        if done:
            break
    return weights


def fit(texts: DataFrame, penalty: float = 3e-4, sizes: tuple[int, ...] = SIZES, bits: int = BITS,
        least_texts: int = 5, least_ratio: float = 0.5) -> ToxicityModel:
    """Fit on ``texts`` (text, label 0 or 1), a bounded training set. Rows with a null label are left out.

    N-grams of fewer than ``least_texts`` texts, or with a log-count ratio nearer to 0
    than ``least_ratio``, carry no weight. What is left of the training set comes to
    the driver for the fit. Without any row of one of the labels every text gets the
    probability 0 or 1 of the label that is there (0 without any row).
    """
    size = 1 << bits
    find = F.udf(lambda text: ngram_buckets(text, sizes, bits).tolist(), "array<int>")
    rows = stored(texts.where(F.col("label").isin(0, 1)).select(F.col("label").cast("double").alias("label"),
                                                               find("text").alias("buckets")), "ngrams")
    labels = {r.label for r in rows.select("label").distinct().collect()}
    if len(labels) < 2:
        return ToxicityModel(np.zeros(size), 500.0 if 1.0 in labels else -500.0, sizes, bits)
    found = rows.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")).toPandas()
    clean, toxic = np.zeros(size), np.zeros(size)
    clean[found["bucket"]], toxic[found["bucket"]] = found["clean"], found["toxic"]
    ratio = np.log((toxic + 1) / (toxic + 1).sum()) - np.log((clean + 1) / (clean + 1).sum())
    ratio[(clean + toxic < least_texts) | (np.abs(ratio) < least_ratio)] = 0
    telling = F.udf(lambda buckets: [b for b in buckets if ratio[b]], "array<int>")
    train = rows.select("label", telling("buckets").alias("buckets")).toPandas()
    columns = np.concatenate([*train["buckets"], []]).astype(np.int64)
    weights = _logistic(np.repeat(np.arange(len(train)), train["buckets"].map(len)), columns, ratio[columns],
                        train["label"].to_numpy(), size, penalty)
    return ToxicityModel(weights[:-1] * ratio, float(weights[-1]), sizes, bits)


def score_texts(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic. A null text counts as empty."""
    handle = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([handle.value.score(text) for text in texts], dtype="float64")

    return docs.withColumn(score_column, score(F.col(text_column).cast("string")))


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from: a fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their ids, outside the held-out fifth."""
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labelled documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
