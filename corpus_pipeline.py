"""From raw documents to training shards, in five stages.

Each stage takes the documents that the one before kept and is written before
the next reads it. ``run`` applies all stages to the stored documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnscope.llm.languages import UNKNOWN, has_letter, identify_languages, train_languages
from vulnscope.llm.leaks import drop_leaks
from vulnscope.llm.mixing import mix
from vulnscope.llm.sharding import add_shards
from vulnscope.llm.simhash import drop_near_copies
from vulnscope.session import saved
from vulnscope.sources.tables import read_table

SHARDS = 40


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: without text or without a single letter."""
    models = train_languages(docs.select("text", F.col("lang").alias("class")))
    if not models:
        # Without labels no language has a name, but a text with letters is still in one.
        return docs.where(has_letter(F.col("text")))
    return identify_languages(docs, models).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return drop_near_copies(docs, words=3, bits=3)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in training order, each as often as its source's target asks for."""
    return mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the shard of each document, so that shards hold nearly equal bytes."""
    return add_shards(docs, shards=SHARDS)


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", keep_unleaked),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents after all stages, with their shard."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
