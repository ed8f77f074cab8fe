"""Search jobs over the record table.

A search is one filter (see :class:`vulnscope.operators.search.Criteria`) over
the record table, then either every match numbered in result order, one page
of it, or its statistics. Result order is newest publication first (undated
last), then id, then newest version first.

The results page needs two things: the page and the statistics of all matches.
:func:`search_job` returns both as lazy DataFrames; run them and each is one
scan, one filter and either a bounded top-k or a one-row aggregate. Nothing
but the page and the statistics row reaches the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.functions.scores import round_half_up
from vulnscope.functions.timefmt import ntz
from vulnscope.operators.numbering import number_rows, search_order, page_of, top_k
from vulnscope.operators.search import Criteria, keyword_weight, matches, weighted_matches
from vulnscope.operators.stats import match_count, score_stats

def id_search_order() -> list:
    """Order of one id's rows: newest publication, then newest version."""
    return [F.col("published_date").desc_nulls_last(), F.col("lastmodified_date").desc_nulls_last()]


def result_columns(df: DataFrame, position: str = "position") -> DataFrame:
    """A results-page row: position, id, description, date, score to one decimal, severity."""
    return df.select(
        F.col(position).cast("long").alias(position),
        "id",
        "description",
        "published_date",
        round_half_up("base_score", 1).alias("base_score"),
        "base_severity",
    )


def search_combined(records: DataFrame, criteria: Criteria) -> DataFrame:
    """Whole matching rows, all nine columns, repeats kept, in no particular order."""
    return matches(records, criteria)


def search_results(records: DataFrame, criteria: Criteria) -> DataFrame:
    """Every match, numbered from 1 in result order, in results-page columns."""
    return result_columns(number_rows(matches(records, criteria), search_order(), "published_date", "position"))


def search_all(records: DataFrame) -> DataFrame:
    """The blank search: every record, numbered newest first."""
    return search_results(records, Criteria())


def search_by_id(records: DataFrame, cve_id: str) -> DataFrame:
    """Rows with exactly this id, newest publication and version first."""
    return result_columns(number_rows(matches(records, Criteria(cve_id=cve_id)), id_search_order(), "published_date", "position"))


def search_ranked(records: DataFrame, criteria: Criteria) -> DataFrame:
    """Every match with ``row_num`` in result order and the unrounded score."""
    numbered = number_rows(matches(records, criteria), search_order(), "published_date", "row_num")
    return numbered.select("row_num", "id", "description", "published_date", "base_score", "base_severity")


def search_weighted(records: DataFrame, keyword: str) -> DataFrame:
    """Keyword matches repeated once per pattern met (anywhere, prefix, suffix), numbered."""
    rows = weighted_matches(records, Criteria(keyword=keyword))
    return result_columns(number_rows(rows, search_order(), "published_date", "position"))


def search_page(records: DataFrame, criteria: Criteria, page: int = 1, per_page: int = 10) -> DataFrame:
    """Positions ``(page-1)*per_page+1 .. page*per_page`` of the matches."""
    found = matches(records, criteria)
    return result_columns(page_of(found, search_order(), "published_date", int(page), int(per_page), "position"))


def search_stats(records: DataFrame, criteria: Criteria) -> DataFrame:
    """One row: match_count, mean_score, min_score, max_score over all matches."""
    return score_stats(matches(records, criteria))


def search_stats_weighted(records: DataFrame, criteria: Criteria) -> DataFrame:
    """Statistics where a keyword match counts once per pattern it meets."""
    if not criteria.has_keyword:
        raise ValueError("weighted statistics need a keyword")
    return score_stats(matches(records, criteria), weight=keyword_weight(criteria.keyword))


def search_match_count(records: DataFrame, criteria: Criteria) -> DataFrame:
    """One row: the number of matches, scored or not."""
    return match_count(matches(records, criteria))


def search_job(
    records: DataFrame, criteria: Criteria, page: int = 1, per_page: int = 10
) -> tuple[DataFrame, DataFrame]:
    """One results page and the statistics of all matches, as two lazy DataFrames."""
    return search_page(records, criteria, page, per_page), search_stats(records, criteria)


def flagship_search(records: DataFrame, keyword: str, year: int = 2020, k: int = 10) -> DataFrame:
    """The ``k`` newest records published in ``year`` that mention ``keyword`` and score 7 to 10."""
    predicate = (
        Criteria(keyword=keyword, start_score=7.0, end_score=10.0).predicate()
        & (F.col("published_date") >= ntz(f"{int(year):04d}-01-01 00:00:00"))
        & (F.col("published_date") < ntz(f"{int(year) + 1:04d}-01-01 00:00:00"))
    )
    return result_columns(top_k(records.where(predicate), search_order(), k, "position"))
