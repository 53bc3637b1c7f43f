"""Prepare a corpus of documents for training, in five stages.

Each stage takes the documents that the one before it wrote. All but the last
keep the columns of ``documents``; the last gives the packed token pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickweave.context import stored
from clickweave.llm import credentials, decontaminate, packing, rules, similarity


#: Documents that a Python task gets at a time. Some are very long, and workers of all stages share an executor's memory.
BATCH_DOCUMENTS = "2000"


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules. From this first stage on, the session hands out smaller batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
    return rules.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near duplicates."""
    return similarity.keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of contaminated documents."""
    return decontaminate.remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in all texts."""
    return credentials.mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 1024 tokens."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; what each one keeps is written before the next starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
