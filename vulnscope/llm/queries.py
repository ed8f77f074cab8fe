"""The text operators with production parameters, each over its whole table.

Every function takes the session and a folder of stored tables and returns one
row per document, vector or hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnscope.llm.audit import filter_interactions
from vulnscope.llm.caps import vector_components
from vulnscope.llm.languages import identify_languages, train_languages
from vulnscope.llm.leaks import find_leaks
from vulnscope.llm.lines import drop_common_lines
from vulnscope.llm.main_text import extract_main_text
from vulnscope.llm.mixing import plan_mix, word_count
from vulnscope.llm.repeats import cut_repeats
from vulnscope.llm.resampling import resample
from vulnscope.llm.sharding import kd_shards
from vulnscope.llm.simhash import simhash_components
from vulnscope.llm.toxicity import fit_toxicity, toxicity
from vulnscope.llm.whitening import whiten
from vulnscope.session import saved
from vulnscope.sources.tables import read_table

#: Labelled high-quality documents that describe the wanted kind of text at most, on average.
WANTED = 20_000


def fold(of: int) -> Column:
    """The document's fold: the checksum of its id, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = kd_shards(read_table(spark, tables_dir, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold(5) != 0)
    number = F.col("doc_id").alias("id")
    weights = fit_toxicity(docs.select(number, "text"), labels.select(number, "toxic"))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and its group within three bits."""
    found = simhash_components(read_table(spark, tables_dir, "documents"), words=3, bits=3)
    printed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", printed.alias("fingerprint"), "component_id")


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by how much they resemble those labelled as good.

    As large a share is selected as the labels call good.
    """
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where("quality in (0, 1)")
    good, known = labels.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    wanted = labels.where((F.col("quality") == 1) & (chance < WANTED / max(good, 1))).select("doc_id")
    return resample(docs, docs.join(F.broadcast(wanted), "doc_id", "left_semi"), good / max(known, 1))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items found in documents: one row per document and item text, with the ids that share it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("leak"))
    first = F.get("leak.item_ids", F.lit(0)).alias("item_id")
    return found.select("doc_id", first, "leak.distance", "leak.item_ids")


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links to vectors of its label with a cosine of at least 0.93, and its group."""
    return vector_components(read_table(spark, tables_dir, "embeddings"), least=0.93)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the training mix takes each document, and when."""
    docs = read_table(spark, tables_dir, "documents")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    planned = plan_mix(sized).select("row.doc_id", "row.size", "source_size", "target", "copies", "due")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select("doc_id", "size", "source_size", "target", taken, "due").orderBy(F.get("due", F.lit(0)), "doc_id")


def uncommon_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without lines that ten or more documents hold."""
    kept = drop_common_lines(read_table(spark, tables_dir, "documents"), enough=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    models = train_languages(docs.where(fold(4) != 2).select("text", F.col("lang").alias("class")))
    found = identify_languages(docs.select("doc_id", "text"), models)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "lang_shares")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four main directions of all distinct ones."""
    return whiten(read_table(spark, tables_dir, "embeddings"), components=4).withColumnRenamed("id", "vec_id")


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
