"""Column expressions used across jobs. All are built-in Spark expressions."""

from vulnscope.functions.scores import (
    clean_score,
    round_half_up,
    score_label,
    score_tenths,
    score_text,
    vector_label,
)
from vulnscope.functions.text import contains_keyword, ends_with_keyword, like_keyword, starts_with_keyword
from vulnscope.functions.timefmt import day_start, feed_time, feed_time_text, next_day_start, ntz

__all__ = [
    "clean_score",
    "round_half_up",
    "score_label",
    "score_tenths",
    "score_text",
    "vector_label",
    "contains_keyword",
    "starts_with_keyword",
    "ends_with_keyword",
    "like_keyword",
    "feed_time",
    "feed_time_text",
    "ntz",
    "day_start",
    "next_day_start",
]
