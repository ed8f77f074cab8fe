"""Ways to find records besides filters: by relevance, shared references, shared visitors and near ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.operators.components import connected_components
from vulnscope.operators.nearest import nearest_names
from vulnscope.operators.relevance import most_relevant
from vulnscope.operators.spread import join_facts
from vulnscope.plans.requests import detail_views, unique_requests
from vulnscope.session import saved

#: Sessions that view more records than this are compared by classes of records, not pair by pair.
BUSY = 500


def relevance_search(log: DataFrame, records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` records whose newest descriptions fit each logged keyword best.

    Of versions with equal dates the greatest description counts. Ids without a description are left out.
    """
    submitted = log.where((F.col("method") == "POST") & (F.col("path") == "/search") & (F.col("form_keyword") != ""))
    keywords = submitted.select(F.lower("form_keyword").alias("question")).distinct()
    newest = records.groupBy("id").agg(F.max(F.struct("lastmodified_date", "description")).alias("newest"))
    found = most_relevant(keywords, newest.select("id", F.col("newest.description").alias("text")), k)
    return found.withColumnRenamed("question", "keyword")


def advisory_groups(records: DataFrame) -> DataFrame:
    """Each id with the group of ids it shares reference URLs with, directly or through others.

    Every id of a URL is linked to the URL's smallest id, so a URL that a third of all
    records cite gives as many links as records, not as pairs.
    """
    cited = records.select("id", F.explode("reference_urls").alias("url")).where("url <> ''").distinct()
    urls = cited.groupBy("url").agg(F.min("id").alias("first_id"), F.count("*").alias("ids")).where("ids > 1")
    shared = saved(join_facts(cited, urls, "url").select("id", "first_id"), "shared-urls")
    groups = connected_components(shared.select(F.col("id").alias("a"), F.col("first_id").alias("b")))
    ids = (
        records.groupBy("id")
        .agg(F.max("base_score").alias("score"))
        .join(shared.groupBy("id").agg(F.count("*").alias("shared_urls")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("group_id"), F.coalesce("shared_urls", F.lit(0)).alias("shared_urls"), "score")
    )
    ids = saved(ids, "grouped-ids")
    totals = ids.groupBy("group_id").agg(F.count("*").alias("group_records"), F.max("score").alias("top_score"))
    return join_facts(ids, totals, "group_id").select("id", "group_id", "group_records", "shared_urls", "top_score")


def found_views(log: DataFrame, records: DataFrame) -> DataFrame:
    """``(session_id, id)``: each stored record that a session asks for, once."""
    views = unique_requests(detail_views(log)).select("session_id", F.col("cve_id").alias("id")).distinct()
    return join_facts(views, records.select("id").distinct(), "id")


def also_viewed(log: DataFrame, records: DataFrame, k: int = 10, busy: int = BUSY) -> DataFrame:
    """For each viewed record the ``k`` others with the most similar set of sessions (Jaccard).

    Sessions with up to ``busy`` records give their pairs. Busier ones, such as crawlers, would give far too
    many. Records that the same busy sessions view, and equally many sessions in all, form a class: with regard to busy
    sessions they are all alike. So classes are compared, and each record gets the first members of its
    most similar classes. No member behind them can rank higher, as sharing other sessions only adds similarity.
    """
    views = saved(found_views(log, records), "record-views")
    sizes = views.groupBy("session_id").agg(F.count("*").alias("records"))
    crawlers = sizes.where(F.col("records") > busy).select("session_id")
    quiet = views.join(crawlers, "session_id", "left_anti").groupBy("session_id").agg(F.collect_list("id").alias("ids"))
    pairs = quiet.select(F.explode("ids").alias("id"), "ids").select("id", F.explode("ids").alias("other_id")).where("id <> other_id")
    quiet_pairs = pairs.groupBy("id", "other_id").agg(F.count("*").alias("quiet"))

    crawled = saved(join_facts(views, crawlers, "session_id"), "crawled-views")
    marks = crawled.groupBy("id").agg(
        F.expr("bit_xor(xxhash64(session_id))").alias("m1"), F.expr("bit_xor(xxhash64(session_id, 1))").alias("m2")
    )
    counted = views.groupBy("id").agg(F.count("*").alias("sessions")).join(marks, "id", "left")
    classes = counted.where("m1 is not null").groupBy("m1", "m2", "sessions").agg(F.min("id").alias("class"))
    members = saved(counted.join(classes, ["m1", "m2", "sessions"], "left").select("id", "sessions", "class"), "record-classes")
    first = Window.partitionBy("class").orderBy("id")
    heads = members.where("class is not null").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)

    seen_by = crawled.join(classes.select(F.col("class").alias("id"), F.col("sessions").alias("own")), "id")
    theirs = seen_by.select("session_id", F.col("id").alias("other_class"), F.col("own").alias("theirs"))
    alike = saved(
        seen_by.join(theirs, "session_id")
        .groupBy(F.col("id").alias("class"), "other_class", "own", "theirs")
        .agg(F.count("*").alias("crawled")),
        "similar-classes",
    )
    similarity = lambda both, one, other: both / (one + other - both)
    nearest = Window.partitionBy("class").orderBy(F.desc("similar"), F.desc("crawled"), "other_id")
    by_class = (
        alike.withColumn("similar", similarity(F.col("crawled"), F.col("own"), F.col("theirs")))
        .join(heads.select(F.col("class").alias("other_class"), F.col("id").alias("other_id")), "other_class")
        .withColumn("n", F.row_number().over(nearest))
        .where(F.col("n") <= k + 1)
        .groupBy("class")
        .agg(F.collect_list("other_id").alias("others"))
    )
    candidates = quiet_pairs.unionByName(
        join_facts(members, by_class, "class")
        .select("id", F.explode("others").alias("other_id"), F.lit(0).cast("long").alias("quiet"))
        .where("id <> other_id")
    )
    candidates = candidates.groupBy("id", "other_id").agg(F.max("quiet").alias("quiet"))
    others = members.select(F.col("id").alias("other_id"), F.col("sessions").alias("other_sessions"), F.col("class").alias("other_class"))
    both = F.col("quiet") + F.coalesce("crawled", F.lit(0))
    compared = (
        join_facts(join_facts(candidates, members, "id"), others, "other_id")
        .join(alike.select("class", "other_class", "crawled"), ["class", "other_class"], "left")
        .select("id", "other_id", both.alias("both_sessions"), similarity(both, F.col("sessions"), F.col("other_sessions")).alias("similarity"))
    )
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), F.desc("both_sessions"), "other_id")
    ranked = compared.withColumn("position", F.row_number().over(best).cast("long")).where(F.col("position") <= k)
    return ranked.select(F.col("id").alias("cve_id"), "position", "other_id", "both_sessions", "similarity")


def id_suggestions(log: DataFrame, records: DataFrame) -> DataFrame:
    """The nearest stored ids to every id that visitors ask for, on a page or in a form, and the table lacks."""
    typed = log.where(F.col("method") == "POST").select(F.col("form_cve_id").alias("name"))
    asked = detail_views(log).select(F.col("cve_id").alias("name")).union(typed).where("name <> ''").distinct()
    stored = records.select(F.col("id").alias("name")).distinct()
    found = nearest_names(asked.join(stored, "name", "left_anti"), stored)
    return found.select(F.col("asked").alias("cve_id"), F.col("stored").alias("suggested_id"), "edits")
