"""Choosing a bounded number of labelled rows to train a classifier on."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1 << 30


def labelled_sample(rows: DataFrame, key: str, label: str, rows_per_label: int) -> DataFrame:
    """Rows of each label in equal shares by a hash of ``key``, about ``rows_per_label`` at most of each.

    Rows without a label are left out.  The choice depends on the keys alone, so a repeated or
    retried run picks the same rows.  There must be few labels: their counts are read by the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    shares = F.create_map(*chain.from_iterable(
        (F.lit(k), F.lit(int(HASH_STEPS * min(1.0, rows_per_label / n)))) for k, n in counts.items()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(HASH_STEPS)) < shares[F.col(label)])
