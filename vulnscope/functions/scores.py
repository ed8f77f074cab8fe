"""Scores and the labels pages show.

Scores are CVSS v3 base scores (0.1 to 10.0). Rounding is half-up everywhere.
Statistics work in integer tenths so that the mean is exact in any engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_score(score: Column | str) -> Column:
    """NaN scores mean "unscored": turn them into null."""
    s = _col(score)
    return F.when(~F.isnan(s), s)


def round_half_up(score: Column | str, digits: int = 1) -> Column:
    """Round half-up to ``digits`` decimals (Spark's ``round`` is half-up)."""
    return F.round(_col(score), digits)


def score_tenths(score: Column | str) -> Column:
    """The score in integer tenths, rounded half-up; null for unscored."""
    return F.round(_col(score) * 10).cast("long")


def score_label(score: Column | str, severity: Column | str) -> Column:
    """``"9.8 CRITICAL"``: the score with exactly one decimal, a space, the severity.

    ``N/A`` when the severity is missing, as the detail and results pages show.
    A row that has a severity but no score (it breaks the all-or-none rule)
    shows ``"N/A <severity>"``, as the detail page prints it.
    """
    sev = _col(severity)
    text = F.coalesce(F.round(_col(score), 1).cast("decimal(4,1)").cast("string"), F.lit("N/A"))
    return F.when(sev.isNull(), F.lit("N/A")).otherwise(F.concat(text, F.lit(" "), sev))


def vector_label(vector: Column | str) -> Column:
    """The attack vector, or ``N/A`` when missing."""
    return F.coalesce(_col(vector), F.lit("N/A"))


def score_text(score: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, with a fraction digit.

    ``9.8`` stays ``9.8`` and ``10`` becomes ``10.0``: Spark's double-to-string
    cast already yields the shortest round-tripping form.
    """
    s = _col(score).cast("string")
    return F.when(s.rlike(r"^-?[0-9]+$"), F.concat(s, F.lit(".0"))).otherwise(s)
