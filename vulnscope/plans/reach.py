"""How many different visitors and ids any range of days has, from one small summary per day.

Counts of different values do not add up over days, and a log holds too many values to keep. A
sketch stands for a day's values in at most 16 KB and can be merged with those of other days. The count read from
it is within 1 % of the true one as a rule, and exact for small numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.plans.requests import detail_views

#: A sketch has 2 to this power slots. More slots make it larger and closer.
PRECISION = 14


def day_summaries(log: DataFrame) -> DataFrame:
    """One row per day with requests: sketches of its sessions and of the ids it asks for."""
    day = F.to_date("requested_at")
    ids = detail_views(log).groupBy(day.alias("day")).agg(F.hll_sketch_agg("cve_id", PRECISION).alias("ids"))
    visitors = log.groupBy(day.alias("day")).agg(F.hll_sketch_agg("session_id", PRECISION).alias("visitors"))
    return visitors.join(ids, "day", "left")


def reach_of_ranges(summaries: DataFrame) -> DataFrame:
    """Different visitors and ids of every range of days, from :func:`day_summaries` alone.

    For each first day the sketches of the days from it on are merged one after another, so a range costs one merge.
    """
    earlier = F.collect_list("day").over(Window.orderBy("day")).alias("earlier")
    ranges = summaries.select("*", earlier).select(
        F.explode("earlier").alias("first_day"), F.col("day").alias("last_day"), "visitors", "ids"
    )
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = lambda sketch: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch).over(so_far)), F.lit(0)).cast("long")
    return ranges.select("first_day", "last_day", count("visitors").alias("visitors"), count("ids").alias("ids_requested"))
