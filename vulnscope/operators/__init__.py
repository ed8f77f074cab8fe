"""Reusable relational steps: search, numbering, statistics, versions, profiles."""

import sys

from pyspark import cloudpickle

from vulnscope.operators.numbering import number_rows, search_order, page_of, top_k
from vulnscope.operators.profile import column_profile, cvss_violations, duplicate_ids, preview, value_counts
from vulnscope.operators.search import Criteria, keyword_weight, matches, weighted_matches

__all__ = [
    "search_order",
    "number_rows",
    "page_of",
    "top_k",
    "column_profile",
    "cvss_violations",
    "duplicate_ids",
    "preview",
    "value_counts",
    "Criteria",
    "keyword_weight",
    "matches",
    "weighted_matches",
]

# Python functions travel to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
