"""Training-text jobs over the stored tables: ``(spark, root) -> DataFrame``, one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.context import fresh_dir
from clickweave.llm import (
    credentials, decontaminate, languages, mixing, packing, passages, personal, rules, similarity, toxicity, warc,
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def id_part(parts: int) -> Column:
    """Part of a fixed split of the documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def span_digests(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts of the span kinds, a checksum of their places, and all spans as ``kind:start:end``."""
    text = "concat_ws(':', s.kind, s.start, s.end)"
    base = f"filter(spans, s -> s.kind in ({', '.join(repr(k) for k in kinds)}))"
    return found.select(
        "doc_id", *[F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(F.expr(f"array_join(transform({base}, s -> {text}), ',')"), 256).alias("base_sha256"),
        F.expr(f"array_join(transform(spans, s -> {text}), ',')").alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document, learned from the two thirds of documents outside the held-out part."""
    docs = read(spark, root, "documents")
    langs, model = languages.learn_languages(docs.where(id_part(3) != 1))
    found = languages.predict_languages(docs, langs, model)
    return found.select("doc_id", (id_part(3) == 1).alias("held_out"), "lang_pred", "score", "languages")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Plain text measures and perplexity of every document, and whether the quality rules keep it."""
    return rules.rate_documents(read(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, as counts and places."""
    return span_digests(personal.find_personal_data(read(spark, root, "documents")), ["email", "ip", "card", "phone"])


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = decontaminate.find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.expr("transform(items, x -> cast(x as string))")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is of good quality, learned from the labels outside the held-out quarter."""
    docs = read(spark, root, "documents")
    labels = read(spark, root, "labels").where(id_part(4) != 2).select("doc_id", F.col("quality").alias("label"))
    found = passages.score_quality(docs, passages.learn_quality(docs, labels))
    return found.select("doc_id", (id_part(4) == 2).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages", "attention")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is toxic, learned from the labels outside the held-out fifth."""
    docs = read(spark, root, "documents")
    labels = read(spark, root, "labels").where(id_part(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return found.select("doc_id", (id_part(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as token pieces placed in sequences of 1024; ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return packing.pack_documents(read(spark, root, "documents"), tokenizer).drop("ids")


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each page is stored."""
    index = warc.write_archive(read(spark, root, "pages"), fresh_dir(spark, "warc"))
    return warc.read_archive(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more."""
    return similarity.group_similar(read(spark, root, "documents"))


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, as counts and places."""
    docs = read(spark, root, "documents")
    return span_digests(credentials.find_secrets(docs, credentials.learn_tags(docs)), ["assign", "access", "hex"])


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes, and the target of its source."""
    plan = mixing.mixing_plan(read(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
