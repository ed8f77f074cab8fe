"""Landed feed pages: decode bodies, judge them, and flatten their items.

A landed file is one HTTP response of the vulnerability feed, saved under
``start_index=<n>``. A good body is one JSON object whose ``result.CVE_Items``
is an array of items; anything else (HTML error pages, truncated text, rate-limit
JSON, empty files) is kept out of the record table and reported instead.

Bodies are parsed once into Spark's semi-structured VARIANT type
(``try_parse_json``): a body that is not JSON gives null instead of failing the
job, and every field is then read with ``try_variant_get``, which returns null
when a path is missing or holds a value of another shape. Nothing in a body is
trusted to have the right shape, and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnscope.functions.timefmt import feed_time

# The CVSS v3 block as stored in a feed item.
CVSS_V3_TYPE = "struct<baseScore: double, baseSeverity: string, attackVector: string, attackComplexity: string>"

# Bad-page reasons, in the order they are tested.
REASON_EMPTY = "empty"
REASON_NOT_JSON = "not_json"
REASON_NO_ITEMS = "no_items"
REASON_ITEM_WITHOUT_ID = "item_without_id"

# What is known of a landed file once its body is read.
PAGE_STATUS = ["page_file", "start_index", "landed_at", "parsed", "total_results", "reason", "items_without_id"]


def _item_id(item: Column) -> Column:
    return F.try_variant_get(item, "$.cve.CVE_data_meta.ID", "string")


def decode_pages(feed_pages: DataFrame) -> DataFrame:
    """One row per landed file with its decoded page.

    Adds ``doc`` (the body as VARIANT, null unless one JSON object), ``items``
    (``result.CVE_Items`` as an array of VARIANT, null unless an array),
    ``parsed``, ``total_results``, ``body_start_index``, ``item_count``,
    ``items_without_id`` and ``reason`` (null for a good page).
    """
    body = F.col("body")
    # A body is one complete object exactly when it forms an array of two with a
    # marker behind it: text after the object breaks the array or adds to it.
    braces = body.rlike(r"^\s*\{") & body.rlike(r"\}\s*$")
    framed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end"]')))
    parts = F.when(braces, F.try_variant_get(framed, "$", "array<variant>"))
    # Pages may repeat a key; the last value counts.
    feed_pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parse is produced by a one-row generator (inline of a one-element
    # array). Catalyst cannot push a filter on generated columns below a
    # generator, so later filters on the page's status run after the parse, on
    # the parsed value, instead of re-parsing the body inside the scan's filter.
    decoded = feed_pages.select("*", F.inline(F.array(F.struct(parts.alias("parts"))))).select(
        *feed_pages.columns, F.when(F.size("parts") == 2, F.get("parts", F.lit(0))).alias("doc")
    )
    with_items = decoded.select(
        "*",
        F.inline(F.array(F.struct(F.try_variant_get("doc", "$.result.CVE_Items", "array<variant>").alias("items")))),
    )
    no_id = F.size(F.filter("items", lambda it: _item_id(it).isNull()))
    judged = with_items.select(
        "*",
        F.col("items").isNotNull().alias("parsed"),
        F.when(F.col("items").isNotNull(), F.try_variant_get("doc", "$.totalResults", "bigint")).alias("total_results"),
        F.when(F.col("items").isNotNull(), F.try_variant_get("doc", "$.startIndex", "bigint")).alias("body_start_index"),
        F.when(F.col("items").isNotNull(), F.size("items").cast("long")).alias("item_count"),
        F.when(F.col("items").isNotNull(), no_id.cast("long")).alias("items_without_id"),
    )
    reason = (
        F.when(F.length("body") == 0, F.lit(REASON_EMPTY))
        .when(F.col("doc").isNull(), F.lit(REASON_NOT_JSON))
        .when(F.col("items").isNull(), F.lit(REASON_NO_ITEMS))
        .when(F.col("items_without_id") > 0, F.lit(REASON_ITEM_WITHOUT_ID))
    )
    return judged.withColumn("reason", reason)


def page_scan(feed_pages: DataFrame) -> DataFrame:
    """Per landed file: offset, landing time, whether it parsed, its total, offset and item count."""
    return decode_pages(feed_pages).select(
        "page_file", "start_index", "landed_at", "parsed", "total_results", "body_start_index", "item_count"
    )


def page_status(feed_pages: DataFrame) -> DataFrame:
    """One small row per landed file, ``PAGE_STATUS``.

    Given such rows, or those of :func:`item_rows`, it parses nothing again.
    """
    if "item_pos" in feed_pages.columns:
        feed_pages = feed_pages.where(F.coalesce("item_pos", F.lit(0)) == 0)
    known = set(PAGE_STATUS) <= set(feed_pages.columns)
    return (feed_pages if known else decode_pages(feed_pages)).select(*PAGE_STATUS)


def bad_pages(feed_pages: DataFrame) -> DataFrame:
    """Landed files that are not usable pages or hold an item without id, with the reason.

    Each file is judged alone: a good retry at the same offset does not clear a bad file.
    """
    return (
        page_status(feed_pages)
        .where(F.col("reason").isNotNull())
        .select(
            "page_file",
            "start_index",
            "landed_at",
            "reason",
            F.when(F.col("reason") == REASON_ITEM_WITHOUT_ID, F.col("items_without_id")).alias("items_without_id"),
        )
    )


def usable_pages(feed_pages: DataFrame) -> DataFrame:
    """Decoded files whose body is a JSON object with an item array."""
    return decode_pages(feed_pages).where(F.col("parsed"))


def page_items(feed_pages: DataFrame) -> DataFrame:
    """One row per item of every usable page: page_file, start_index, landed_at, item_pos, item."""
    return usable_pages(feed_pages).select(
        "page_file",
        "start_index",
        "landed_at",
        F.posexplode("items").alias("item_pos", "item"),
    ).withColumn("item_pos", F.col("item_pos").cast("long"))


def items_without_id(feed_pages: DataFrame) -> DataFrame:
    """Items of usable pages that have no id, with their file, position and JSON text."""
    return (
        page_items(feed_pages)
        .where(_item_id(F.col("item")).isNull())
        .select("page_file", "start_index", "item_pos", F.to_json("item").alias("item"))
    )


def item_fields(item: Column) -> list[Column]:
    """The flat fields of one feed item (a VARIANT)."""
    urls = F.try_variant_get(item, "$.cve.references.reference_data", "array<variant>")
    url_texts = F.transform(urls, lambda r: F.try_variant_get(r, "$.url", "string"))
    return [
        _item_id(item).alias("id"),
        F.try_variant_get(item, "$.cve.description.description_data[0].value", "string").alias("description"),
        F.coalesce(F.filter(url_texts, lambda u: u.isNotNull()), F.array().cast("array<string>")).alias(
            "reference_urls"
        ),
        F.try_variant_get(item, "$.publishedDate", "string").alias("publishedDate"),
        F.try_variant_get(item, "$.lastModifiedDate", "string").alias("lastModifiedDate"),
        F.try_variant_get(item, "$.impact.baseMetricV3.cvssV3", CVSS_V3_TYPE).alias("cvss"),
    ]


def cvss_columns(cvss: Column) -> list[Column]:
    """The four CVSS v3 metrics under the all-or-none rule, plus ``scored``.

    All four are copied only when all four are present and non-null; otherwise
    all four are null. Severity is never derived from the score.
    """
    fields = {
        "base_score": cvss.getField("baseScore"),
        "base_severity": cvss.getField("baseSeverity"),
        "attack_vector": cvss.getField("attackVector"),
        "attack_complexity": cvss.getField("attackComplexity"),
    }
    scored = F.coalesce(
        fields["base_score"].isNotNull()
        & fields["base_severity"].isNotNull()
        & fields["attack_vector"].isNotNull()
        & fields["attack_complexity"].isNotNull(),
        F.lit(False),
    )
    return [scored.alias("scored")] + [F.when(scored, v).alias(k) for k, v in fields.items()]


def item_rows(feed_pages: DataFrame) -> DataFrame:
    """Every item of every landed file in flat columns, beside the ``PAGE_STATUS`` of its file.

    A file without items has one row, with a null ``item_pos``. Jobs that need
    items and reports store these rows and pass them on in place of the pages,
    so that each body is parsed once; such rows are returned as they are.
    ``publishedDate`` and ``lastModifiedDate`` hold the feed's text.
    """
    if "item_pos" in feed_pages.columns:
        return feed_pages
    items = decode_pages(feed_pages).select(*PAGE_STATUS, F.posexplode_outer("items").alias("item_pos", "item"))
    return items.select(*PAGE_STATUS, F.col("item_pos").cast("long").alias("item_pos"), *item_fields(F.col("item"))).select(
        *PAGE_STATUS,
        "item_pos",
        "id",
        "description",
        "reference_urls",
        "publishedDate",
        "lastModifiedDate",
        feed_time("publishedDate").alias("published_date"),
        feed_time("lastModifiedDate").alias("lastmodified_date"),
        *cvss_columns(F.col("cvss")),
    )


def flat_items(feed_pages: DataFrame) -> DataFrame:
    """Every item with an id on every usable page, retries included, as :func:`item_rows` has them."""
    return item_rows(feed_pages).where(F.col("id").isNotNull())
