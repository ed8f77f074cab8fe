"""Quality selection by importance resampling.

Two hashed n-gram models are counted: one over texts of the wanted kind, one over
all raw texts. A document's importance is the ratio of its likelihoods
under the two. Adding Gumbel noise to the logarithm and keeping the k largest
sums draws k documents without replacement in proportion to importance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vulnscope.llm.frames import quoted
from vulnscope.llm.grams import class_counts, gram_counts, log_shares
from vulnscope.session import saved

WIDTH = 4


def largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column.

    Approximate quantiles bracket it; only the rows between them are sorted.
    """
    n = rows.count()
    if k >= n:
        return float("-inf")
    ends = [min(1.0, max(0.0, 1 - k / n + d)) for d in (-0.001, 0.001)]
    low, high = rows.agg(F.percentile_approx(column, ends, 10_000)).first()[0]
    above, inside = rows.agg(F.count_if(F.col(column) > high), F.count_if(F.col(column).between(low, high))).first()
    if not above < k <= above + inside:
        low, high, above = float("-inf"), float("inf"), 0
    band = rows.where(F.col(column).between(low, high)).orderBy(F.col(column).desc())
    return band.limit(k - above).agg(F.min(column)).first()[0]


def resample(docs: DataFrame, wanted: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, log_ratio, draw, selected)`` for every document.

    ``wanted`` holds texts of the target kind in a column ``text``. ``selected`` marks the
    ``share`` of all rows with the largest ``draw``. The noise depends on the id alone, so reruns agree. Null and empty
    texts have a ratio near 1. Rows that tie at the limit are all selected. An empty table gives an
    empty table.
    """
    text = F.col(quoted(text_col))
    raw = class_counts(docs.select(text.alias("text"), F.lit("raw").alias("class")), WIDTH)
    good = class_counts(wanted.select("text", F.lit("good").alias("class")), WIDTH)
    zero = np.zeros_like(next(iter(raw.values()), np.zeros(1)))
    ratio = log_shares(good.get("good", zero)) - log_shares(raw.get("raw", zero))

    @pandas_udf("double")
    def importance(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratio[bins] @ counts) for bins, counts in (gram_counts(t, WIDTH) for t in texts)], dtype=float)

    number = F.col(quoted(id_col))
    chance = (F.shiftrightunsigned(F.xxhash64(number), 11).cast("double") + 0.5) / float(1 << 53)
    drawn = docs.select(number.alias("doc_id"), importance(text).alias("log_ratio"), (-F.log(-F.log(chance))).alias("noise"))
    scored = saved(drawn.select("doc_id", "log_ratio", (F.col("log_ratio") + F.col("noise")).alias("draw")), "importance")
    limit = largest(scored, "draw", round(share * scored.count()))
    return scored.withColumn("selected", F.col("draw") >= limit)
