"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.sampling import labelled_sample

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
SPACE = 32
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """For each code point of the basic plane: itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else SPACE for c in range(1 << 16)], dtype=np.uint32)


def letters(text: str | None, table: np.ndarray) -> np.ndarray:
    """The text's lower-case code points, each run of other characters than letters as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype=np.uint32)
    high = codes >= len(table)
    out = table[np.where(high, 0, codes)]
    if high.any():
        out[high] = [c if chr(c).isalpha() else SPACE for c in codes[high].tolist()]
    space = out == SPACE
    out = out[~(space & np.concatenate(([True], space[:-1])))]
    return out if len(out) else np.empty(0, np.uint32)


def ngram_buckets(codes: np.ndarray) -> np.ndarray:
    """The hash buckets of all character n-grams, repeats included, with a space before and after the text."""
    codes = np.concatenate(([SPACE], codes, [SPACE])).astype(np.uint64)
    grams = []
    for order in ORDERS:
        if len(codes) < order:
            break
        mixed = np.full(len(codes) - order + 1, order, dtype=np.uint64)
        for i in range(order):
            mixed = (mixed ^ codes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        grams.append(mixed & np.uint64(BUCKETS - 1))
    return np.concatenate(grams).astype(np.int64)


def count_ngrams(batches):
    """Per partition: how often each language uses each bucket, as (lang, bucket, n) rows."""
    table, counts = letter_table(), {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            codes = letters(text, table)
            if len(codes):
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                counts[lang] += np.bincount(ngram_buckets(codes), minlength=BUCKETS)
    for lang, n in counts.items():
        used = np.flatnonzero(n)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": n[used]})


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the log-probability of each n-gram bucket (rows) in each of them (columns)."""

    languages: tuple[str, ...]
    log_probability: np.ndarray


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          rows_per_language: int = 5000, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on at most about ``rows_per_language`` rows of each language.

    Rows without text or language teach nothing.  Counts are summed on the executors; the driver
    receives one number per language and bucket.  Without any usable row the model knows no language.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = labelled_sample(rows.where(F.col("text").isNotNull()), "key", "lang", rows_per_language)
    counts = sample.select("text", "lang").mapInPandas(count_ngrams, "lang string, bucket int, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((BUCKETS, len(languages)), smoothing)
    columns = counts["lang"].map({name: i for i, name in enumerate(languages)})
    table[counts["bucket"].to_numpy(int), columns.to_numpy(int)] += counts["n"].to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify(text: Column, model: LanguageModel) -> Column:
    """The text's language as a struct of lang and score, the language's share of the probability.

    Every language is equally likely beforehand.  A null text, one without a letter, and any text
    under a model that knows no language get ``und`` with score 0.  Of equally likely languages the first
    in alphabetical order wins.
    """
    languages, weights = model.languages, model.log_probability

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = letter_table()
        for texts in batches:
            found = []
            for value in texts:
                codes = letters(value, table)
                if not len(codes) or not languages:
                    found.append((UNKNOWN, 0.0))
                    continue
                total = weights[ngram_buckets(codes)].sum(axis=0, dtype=np.float64)
                best = int(total.argmax())
                found.append((languages[best], float(1.0 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return predict(text)
