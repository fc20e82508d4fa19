"""Toxicity scores: logistic regression over hashed word n-grams, fitted by FTRL-proximal."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.sampling import labelled_sample

BUCKETS = 1 << 20
WORD = re.compile(r"[^\W_]+")


def features(text: str | None) -> np.ndarray:
    """The distinct hash buckets of a text's words, word pairs and pairs with one word between.

    The first bucket stands for the bias and is in every text, also in an empty one.
    """
    words = WORD.findall((text or "").lower())
    hashed = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))
    mixed = [hashed]
    for gap in (1, 2):
        mixed.append((hashed[:-gap] * np.uint64(0x9E3779B1) + hashed[gap:]) * np.uint64(2 * gap + 1))
    spread = np.concatenate(mixed) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    return np.unique(np.concatenate(([0], 1 + spread % np.uint64(BUCKETS - 1)))).astype(np.int32)


def sigmoid(x: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0))))


@dataclass(frozen=True)
class Ftrl:
    """Learning settings: the rate's scale and offset, the L1 and L2 strength, and passes over the sample."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    passes: int = 4

    def fit(self, rows: list[np.ndarray], labels: list[int]) -> np.ndarray:
        """Weights per bucket; the L1 term keeps those of uninformative buckets at exactly zero."""
        z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for _ in range(self.passes):
            for at, label in zip(rows, labels):
                weights = self._weights(z[at], n[at])
                gradient = sigmoid(weights.sum()) - label
                grown = n[at] + gradient * gradient
                z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / self.alpha * weights
                n[at] = grown
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          rows_per_label: int = 8000, settings: Ftrl = Ftrl()) -> pd.DataFrame:
    """Fit on at most about ``rows_per_label`` documents of each label (1 toxic, 0 not); returns (bucket, weight).

    The sample is drawn from the labels alone; it is small by its bound, so it is sent to the documents
    and no text is shuffled.  Features are made in parallel.  One task then learns from them, in an order
    fixed by a hash of the key, and hands the driver the weights that are not zero.  Rows without a
    label are left out, a null text counts as empty, and without any row there is no weight.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct()
    chosen = labelled_sample(known, "key", "label", rows_per_label).withColumnRenamed("key", "_key")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = rows.join(F.broadcast(chosen), F.col("key") == F.col("_key"))

    @F.pandas_udf("array<int>")
    def buckets(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    def learn(batches):
        found, labels = [], []
        for batch in batches:
            found += list(batch["buckets"])
            labels += batch["label"].tolist()
        weights = settings.fit(found, labels)
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"bucket": used, "weight": weights[used]})

    return sample.select("key", "label", buckets("text").alias("buckets")).repartition(1) \
        .sortWithinPartitions(F.xxhash64("key"), "key", "label").select("label", "buckets") \
        .mapInPandas(learn, "bucket int, weight double").toPandas()


def toxicity(text: Column, weights: pd.DataFrame) -> Column:
    """The probability (0 to 1) that the text is toxic; a null text scores like an empty one."""
    used, values = weights["bucket"].to_numpy(int), weights["weight"].to_numpy(float)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(BUCKETS)
        dense[used] = values
        for texts in batches:
            yield pd.Series([sigmoid(dense[features(t)].sum()) for t in texts], dtype=float)

    return score(text)
