"""Corpus statistics and tokenization over a text column, JVM-side throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import (chars_without_feeds, line_count, line_space_tokens, nonword_words,
                                       text_lines, whitespace_words)

HOT_WORD = 20


def word_counts(docs: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of every word: lines split on single spaces, case and punctuation kept."""
    words = docs.select(F.explode(line_space_tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def line_frequency(docs: DataFrame, col: str = "text") -> DataFrame:
    lines = docs.select(F.explode(text_lines(col)).alias("line"))
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("count"))


def char_count(docs: DataFrame, col: str = "text") -> DataFrame:
    """Total lines and code points (line feeds excluded), computed without splitting."""
    present = docs.where(F.col(col).isNotNull())
    return present.agg(
        F.coalesce(F.sum(line_count(col)), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(chars_without_feeds(col)), F.lit(0)).cast("bigint").alias("chars"),
    )


def tokenize(docs: DataFrame, col: str = "text") -> DataFrame:
    return docs.select("doc_id", whitespace_words(col).alias("words"), nonword_words(col).alias("regex_words"))


def occurrences(lists: DataFrame, words: str) -> DataFrame:
    """Each word of a document's list once, with how often it stands there (``tf``).

    Equal words are neighbours in the sorted list, so a run's length is its word's count.
    """
    begins = F.array_compact(F.transform(words, lambda w, i: F.when((i == 0) | (w != F.get(words, i - 1)), i)))
    runs = F.transform("_begins", lambda i, run: F.struct(
        F.get(words, i).alias("word"),
        (F.coalesce(F.get("_begins", run + 1), F.size(words)) - i).cast("bigint").alias("tf")))
    return lists.withColumn(words, F.sort_array(words)).withColumn("_begins", begins).select("doc_id", F.inline(runs))


def tfidf(docs: DataFrame, col: str = "text") -> DataFrame:
    """tf * ln((N + 1) / (df + 1)) per (document, word).

    Texts are dealt by document before they are split, since they are smaller than
    their counted words. Words are counted one document at a time, so that no task
    holds those of all its documents. Words of more than one document in ``HOT_WORD``
    are at most ``HOT_WORD`` times as many as a document has words: their frequencies
    are sent to all tasks, so that only the rows of rarer words are dealt again, by word.
    """
    present = docs.where(F.col(col).isNotNull()).select("doc_id", col)
    # texts of the same id are one document
    texts = present.repartition("doc_id").groupBy("doc_id").agg(F.collect_list(col).alias("_texts"))
    lists = texts.select("doc_id", F.flatten(F.transform("_texts", whitespace_words)).alias("_words"))
    tf = occurrences(lists, "_words")
    n = present.agg(F.count(F.lit(1)).alias("_n"))
    df = lists.select(F.explode(F.array_distinct("_words")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("df")).crossJoin(F.broadcast(n))
    hot = F.col("df") * HOT_WORD > F.col("_n")
    common = F.broadcast(df.where(hot))
    rare = tf.join(F.broadcast(df.where(hot).select("word")), "word", "left_anti").join(df.where(~hot), "word")
    return tf.join(common, "word").unionByName(rare).select(
        "doc_id", "word", "tf", "df",
        (F.col("tf") * F.log((F.col("_n") + 1) / (F.col("df") + 1))).alias("weight"),
    )
