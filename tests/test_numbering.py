"""Global numbering on data that spans several shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vulnscope.functions.text import like_keyword
from vulnscope.operators.numbering import number_rows, page_of, sorted_ranges
from vulnscope.sources.feed import decode_pages


def order():
    return [F.col("day").desc_nulls_last(), F.col("id").asc()]


def _rows(spark):
    day = F.when(F.col("id") % 97 != 0, F.expr("cast(id * 7919 % 5000 as int)"))
    return spark.range(300_000).select((F.col("id") % 150_000).alias("id"), day.alias("day"), F.md5(F.col("id").cast("string")).alias("body"))


@pytest.mark.parametrize("partitions", ["8", "200"])
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_every_row_is_numbered_once(spark, tmp_path, partitions, adaptive):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        number_rows(_rows(spark), order(), "day").write.parquet(str(tmp_path / "numbered"))
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    got = spark.read.parquet(str(tmp_path / "numbered")).toPandas().sort_values("position", ignore_index=True)
    assert got["position"].tolist() == list(range(1, 300_001))
    want = _rows(spark).toPandas().sort_values(["day", "id", "body"], ascending=[False, True, True], ignore_index=True)
    assert got["body"].tolist() == want["body"].tolist()


def test_a_date_with_a_third_of_all_rows_is_split(spark):
    undated = F.when(F.col("id") % 3 != 0, F.expr("cast(id * 7919 % 5000 as int)"))
    # Every row occurs twice, and one of them very often.
    number = F.when(F.col("id") > 30_000, F.col("id") % 150_000).otherwise(0)
    rows = spark.range(300_000).select(number.alias("id"), undated.alias("day"))
    got = number_rows(rows, order(), "day", task_rows=20_000).toPandas().sort_values("position", ignore_index=True)
    assert got["position"].tolist() == list(range(1, 300_001))
    want = rows.toPandas().sort_values(["day", "id"], ascending=[False, True], ignore_index=True)
    assert got["day"].equals(want["day"]) and got["id"].equals(want["id"])
    parts = [r["count"] for r in sorted_ranges(rows, order(), 16).groupBy("__part").count().collect()]
    assert len(parts) == 16 and max(parts) < 40_000


def test_pages_agree_on_both_sides_of_the_shallow_limit(spark):
    numbered = number_rows(_rows(spark), order(), "day").where("position between 9901 and 10100").collect()
    pages = [row for page in (100, 101) for row in page_of(_rows(spark), order(), "day", page, 100).collect()]
    assert sorted(pages) == sorted(numbered)


@pytest.mark.parametrize(
    "keyword, hits", [("c:\\temp", [0]), ("100\\%", [1]), ("a\\_b", [2]), ("a_b", [2, 3]), ("b\\", [4]), ("\\\\", [5])]
)
def test_backslash_makes_the_next_character_literal(spark, keyword, hits):
    texts = ["in C:temp now", "100% sure", "a_b", "axb", "ends in b%", "a\\c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, d string")
    assert sorted(r["n"] for r in rows.where(like_keyword("d", keyword)).collect()) == hits


def test_a_page_is_one_complete_object(spark):
    good = '{"totalResults": 3, "result": {"CVE_Items": []}}'
    bodies = [good, f'{good} {{"x":1}}', f"{good} junk }}", f'{good},{{"x":1}}', good.replace("3,", '3, "a": 1, "a": 2,'), f" {good}\n"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "start_index long, body string")
    reasons = {r["start_index"]: r["reason"] for r in decode_pages(rows).select("start_index", "reason").collect()}
    assert reasons == {0: None, 1: "not_json", 2: "not_json", 3: "not_json", 4: None, 5: None}
