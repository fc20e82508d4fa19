"""Join-side layout of small dimensions: replicate (broadcast) only under a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000


def replicated(dim: DataFrame, style: str = "all", max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """A dimension as a join input laid out by ``style``.

    ``all`` keeps a whole copy beside every fact partition (a broadcast hint),
    but only after counting the rows and finding them within ``max_rows``;
    larger dimensions fall back to a shuffled join.  ``auto`` gives no hint,
    so Spark and adaptive execution decide from the measured size.
    """
    if style == "auto":
        return dim
    if style != "all":
        raise ValueError("style must be 'all' or 'auto'")
    return F.broadcast(dim) if dim.count() <= max_rows else dim
