"""Keyword predicates over a description.

Matching lower-cases both sides with Spark's ``lower`` and compares literally:
no trimming, no word boundaries, and ``%``, ``_``, quotes and backslashes are
ordinary characters. Only :func:`like_keyword` gives ``%`` and ``_`` their
SQL wildcard meaning, for callers that want the literal-pattern behaviour.
A null description never matches.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lower_lit(keyword: str) -> Column:
    return F.lower(F.lit(keyword))


def contains_keyword(description: Column | str, keyword: str) -> Column:
    """Lower-cased description contains the lower-cased keyword anywhere."""
    return F.lower(_col(description)).contains(_lower_lit(keyword))


def starts_with_keyword(description: Column | str, keyword: str) -> Column:
    """Lower-cased description begins with the lower-cased keyword."""
    return F.lower(_col(description)).startswith(_lower_lit(keyword))


def ends_with_keyword(description: Column | str, keyword: str) -> Column:
    """Lower-cased description ends with the lower-cased keyword."""
    return F.lower(_col(description)).endswith(_lower_lit(keyword))


def like_keyword(description: Column | str, keyword: str) -> Column:
    """``lower(description) LIKE '%' || lower(keyword) || '%'``.

    ``%`` matches any run of characters (line breaks included), ``_`` exactly one,
    and a backslash makes the next character literal.
    """
    return F.like(F.lower(_col(description)), F.lower(F.lit(_like_pattern(f"%{keyword}%"))))


def _like_pattern(text: str) -> str:
    """``text`` without the backslashes that stand before ordinary characters.

    ``LIKE`` accepts a backslash only before ``%``, ``_`` and another backslash.
    """
    return re.sub(r"\\(.)", lambda m: m[0] if m[1] in "%_\\" else m[1], text, flags=re.DOTALL)
