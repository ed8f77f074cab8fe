"""Table profiles: category counts, column profile, duplicates, invariant checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.operators.numbering import number_rows, top_k
from vulnscope.schema import CVSS_COLUMNS, RECORD_COLUMNS


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-null value, most frequent first.

    Columns: ``column``, ``count`` and ``rank`` (1 = most frequent; ties by value).
    The count is a partial aggregate per task before the shuffle.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("long").alias("count"))
    ranked = number_rows(counts, [F.col("count").desc(), F.col(column).asc()], "count", "rank")
    return ranked.select(column, "count", "rank")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: ordinal, column_name, data_type, row_count, non_null_count.

    One pass over the table: a single aggregate of ``count(*)`` and ``count(c)``
    for every column, unpivoted into one row per column. Types come from the schema.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)]
    counted = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("long").alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__nn{i}").cast("long").alias("non_null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counted.select(F.col("__rows").cast("long").alias("row_count"), F.inline(entries)).select(
        "ordinal", "column_name", "data_type", "row_count", "non_null_count"
    )


def duplicate_ids(records: DataFrame) -> DataFrame:
    """Ids stored more than once: occurrences, distinct rows, versions, latest version.

    A distinct row compares all nine columns with null equal to null. Ids are
    counted first, so that only rows of repeated ids are compared.
    """
    repeated = records.groupBy(F.col("id").alias("repeated_id")).count().where("count > 1")
    records = records.join(repeated, F.col("id").eqNullSafe(F.col("repeated_id")), "left_semi")
    row = F.struct(*[F.col(c) for c in RECORD_COLUMNS])
    return records.groupBy("id").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences"),
        F.count_distinct(row).cast("long").alias("distinct_rows"),
        F.count_distinct("lastmodified_date").cast("long").alias("versions"),
        F.max("lastmodified_date").alias("latest_modified"),
    )


def cvss_violations(records: DataFrame) -> DataFrame:
    """Rows where some but not all of the four CVSS v3 columns are null."""
    nulls = sum(F.col(c).isNull().cast("int") for c in CVSS_COLUMNS)
    return records.where((nulls > 0) & (nulls < len(CVSS_COLUMNS))).select("id", "lastmodified_date", *CVSS_COLUMNS)


def preview(records: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by id, newest version first, numbered as ``row_no``."""
    order = [F.col("id").asc_nulls_last(), F.col("lastmodified_date").desc_nulls_last()]
    return top_k(records, order, n, "row_no")
