"""Ranked text search over an inverted index.

The index holds, for each wanted word, the documents with it, how often it occurs there and how
long they are. A document's relevance is the sum over the question's words of the word's rarity times a
frequency that levels off, less so in short documents (Okapi BM25).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.session import saved

#: A word is an unbroken run of letters and numbers of any script.
WORD = r"[\p{L}\p{N}]+"
#: A word that occurs f times in a document of d words, where a is the mean, counts
#: GAIN * f / (f + SHORT + LONG * d / a) times its rarity.
GAIN, SHORT, LONG = 2.2, 0.3, 0.9


def words(text: Column) -> Column:
    """The words of a text in lower case, repeats included."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def most_relevant(questions: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """``(question, position, id, relevance)``: the ``k`` documents that fit each text best.

    ``questions`` has a column ``question``, ``documents`` has ``id`` (one row each) and ``text``. Only documents
    with at least one of the words count. Equal relevance, at ten decimals, goes by id.

    Questions with the same words are answered once. Documents are read once; of their words only
    those that some question has are kept, counted within the task that reads them.
    """
    asked = questions.select("question", F.array_sort(F.array_distinct(words("question"))).alias("terms")).distinct()
    terms = asked.select("terms").distinct().select("terms", F.explode("terms").alias("word"))
    texts = documents.where("text is not null").select("id", words("text").alias("words"))
    counted = texts.select("id", F.size("words").alias("length"), "words")
    total, mean = counted.agg(F.count("*"), F.avg("length")).first()
    index = saved(
        counted.select("id", "length", F.explode("words").alias("word"))
        .join(terms.select("word").distinct(), "word")
        .groupBy("id", "length", "word")
        .agg(F.count("*").alias("times")),
        "word-index",
    )
    holders = index.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.lit(total) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    level = F.col("times") + SHORT + LONG * F.col("length") / F.lit(mean or 1.0)
    weighted = index.join(holders, "word").select(
        "word", "id", (rarity * GAIN * F.col("times") / level).alias("weight")
    )
    scores = weighted.join(terms, "word").groupBy("terms", "id").agg(F.round(F.sum("weight"), 10).alias("relevance"))
    # The rank limit is applied in each task before the shuffle, so a common word costs little.
    best = Window.partitionBy("terms").orderBy(F.desc("relevance"), "id")
    ranked = scores.withColumn("position", F.row_number().over(best).cast("long")).where(F.col("position") <= k)
    return asked.join(ranked, "terms").select("question", "position", "id", "relevance")
