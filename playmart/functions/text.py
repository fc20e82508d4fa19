"""Text functions: names, locations, browser strings and loose title matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one blank; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def state_of(location: Column | str) -> Column:
    """Text after the last ``', '`` of a location; null when there is none.

    ``'Ab-Cd, NY-NJ-PA'`` gives the state group ``'NY-NJ-PA'``.
    """
    loc = _col(location)
    return F.when(loc.contains(", "), F.substring_index(loc, ", ", -1))


# Operating-system families in the order they are tested: (substrings, family).
AGENT_FAMILIES = (
    (("iPhone", "iPad"), "iOS"),
    (("Android",), "Android"),
    (("Windows",), "Windows"),
    (("Macintosh",), "Mac"),
    (("Linux",), "Linux"),
)


def agent_family(user_agent: Column | str) -> Column:
    """Operating-system family of a browser string; exact-case substring tests, first match wins."""
    ua = _col(user_agent)
    out = None
    for needles, family in AGENT_FAMILIES:
        cond = None
        for n in needles:
            c = ua.contains(n)
            cond = c if cond is None else (cond | c)
        out = F.when(cond, F.lit(family)) if out is None else out.when(cond, F.lit(family))
    return out.otherwise(F.lit("Other"))


def _norm_one(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@F.pandas_udf(T.StringType())
def loose_key(s: pd.Series) -> pd.Series:
    """Unicode NFC form, outer white space stripped, full Unicode lower case.

    Spark has no built-in Unicode normalization, so this runs as an Arrow
    batched helper.  Callers apply it to distinct values only.
    """
    return s.map(_norm_one, na_action="ignore")


def whole_int(s: Column | str) -> Column:
    """The int value of a decimal whole-number text; null when it is not one or is out of int range."""
    s = _col(s)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))
