"""Search criteria and the one predicate they compile to.

A search has six optional criteria: an exact id, a keyword, a whole-day
publication range and an inclusive score range. ``None`` and ``""`` mean unset;
``0`` is a real score bound. All set criteria are ANDed into one ``Column`` and
applied in a single ``where``, so a search is one scan: id, date and score
comparisons against bare columns and typed literals reach the Parquet reader as
pushed filters, and a partitioned table is pruned by its year column when the
caller passes it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnscope.functions.text import contains_keyword, ends_with_keyword, like_keyword, starts_with_keyword
from vulnscope.functions.timefmt import day_start, next_day_start

KEYWORD_MODES = ("anywhere", "prefix", "suffix", "wildcard")


def _unset(value) -> bool:
    return value is None or (isinstance(value, str) and value == "")


def _as_date(value) -> _dt.date | None:
    if _unset(value):
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def _as_score(value) -> float | None:
    if _unset(value):
        return None
    return float(value)


@dataclass(frozen=True)
class Criteria:
    """One search request's criteria; every field is optional."""

    cve_id: str | None = None
    keyword: str | None = None
    start_date: str | _dt.date | None = None
    end_date: str | _dt.date | None = None
    start_score: float | str | None = None
    end_score: float | str | None = None
    keyword_mode: str = "anywhere"

    def __post_init__(self):
        if self.keyword_mode not in KEYWORD_MODES:
            raise ValueError(f"keyword_mode must be one of {KEYWORD_MODES}")

    @property
    def has_keyword(self) -> bool:
        return not _unset(self.keyword)

    def predicate(self) -> Column:
        """The conjunction of every set criterion; ``TRUE`` when none is set."""
        parts: list[Column] = []
        if not _unset(self.cve_id):
            parts.append(F.col("id") == F.lit(self.cve_id))
        if self.has_keyword:
            parts.append(keyword_predicate(self.keyword, self.keyword_mode))
        start, end = _as_date(self.start_date), _as_date(self.end_date)
        if start is not None:
            parts.append(F.col("published_date") >= day_start(start))
        if end is not None:
            parts.append(F.col("published_date") < next_day_start(end))
        low, high = _as_score(self.start_score), _as_score(self.end_score)
        if low is not None:
            parts.append(F.col("base_score") >= F.lit(low))
        if high is not None:
            parts.append(F.col("base_score") <= F.lit(high))
        if not parts:
            return F.lit(True)
        return reduce(lambda a, b: a & b, parts)


def keyword_predicate(keyword: str, mode: str = "anywhere") -> Column:
    """The description test for one keyword mode."""
    if mode == "anywhere":
        return contains_keyword("description", keyword)
    if mode == "prefix":
        return starts_with_keyword("description", keyword)
    if mode == "suffix":
        return ends_with_keyword("description", keyword)
    if mode == "wildcard":
        return like_keyword("description", keyword)
    raise ValueError(mode)


def matches(records: DataFrame, criteria: Criteria) -> DataFrame:
    """Every record row that meets all set criteria, repeats kept, whole rows."""
    return records.where(criteria.predicate())


def keyword_weight(keyword: str) -> Column:
    """``1 + p + s``: how many of the anywhere/prefix/suffix patterns a match meets."""
    return (
        F.lit(1)
        + starts_with_keyword("description", keyword).cast("int")
        + ends_with_keyword("description", keyword).cast("int")
    )


def weighted_matches(records: DataFrame, criteria: Criteria) -> DataFrame:
    """Matches repeated once per keyword pattern they meet (anywhere, prefix, suffix).

    This equals appending the three pattern searches to each other, but it is
    one scan and one filter: each match is expanded in place with ``explode``.
    """
    if not criteria.has_keyword:
        raise ValueError("weighted search needs a keyword")
    weight = keyword_weight(criteria.keyword)
    return (
        matches(records, criteria)
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), weight)))
        .drop("__copy")
    )
