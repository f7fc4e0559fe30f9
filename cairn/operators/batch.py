"""Batch inference with a caller's model: loaded once per task, applied to
Arrow batches of rows with ``mapInPandas``."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame


def batch_score(df: DataFrame, key: str, text: str, scorer: Callable[[], Callable[[pd.Series], pd.DataFrame]]
                ) -> DataFrame:
    """``(key, label, score)`` for every row. ``scorer()`` is called once per task
    and returns a function from a Series of texts to a frame with ``label`` and
    ``score`` columns."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = scorer()
        for pdf in batches:
            out = predict(pdf[text])
            yield pd.DataFrame({key: pdf[key].to_numpy(), "label": out["label"].to_numpy(),
                                "score": out["score"].to_numpy(dtype=float)})

    key_type = dict(df.dtypes)[key]
    return df.select(key, text).mapInPandas(run, f"{key} {key_type}, label string, score double")


class TableScorer:
    """A multinomial naive Bayes text model as plain tables (vocabulary, IDF,
    class log-probabilities and priors); calling it gives the predict function."""

    def __init__(self, vocab, idf, theta, prior, labels, pattern: str):
        self.vocab = list(vocab)
        self.idf = np.asarray(idf, dtype=float)
        self.theta = np.asarray(theta, dtype=float)
        self.prior = np.asarray(prior, dtype=float)
        self.labels = list(labels)
        self.pattern = pattern

    def __call__(self):
        index = {t: i for i, t in enumerate(self.vocab)}
        token = regex.compile(self.pattern)

        def predict(texts: pd.Series) -> pd.DataFrame:
            labels, scores = [], []
            for t in texts.fillna(""):
                counts: dict[int, float] = {}
                for w in token.findall(t.lower()):
                    i = index.get(w)
                    if i is not None:
                        counts[i] = counts.get(i, 0.0) + 1.0
                idx = np.fromiter(counts.keys(), dtype=np.int64, count=len(counts))
                val = np.fromiter(counts.values(), dtype=float, count=len(counts)) * self.idf[idx]
                norm = np.linalg.norm(val)
                if norm > 0:
                    val = val / norm
                logp = self.prior + self.theta[:, idx] @ val
                p = np.exp(logp - logp.max())
                p /= p.sum()
                labels.append(self.labels[int(np.argmax(p))])
                scores.append(float(p[-1]))
            return pd.DataFrame({"label": labels, "score": scores})

        return predict
