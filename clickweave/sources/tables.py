"""Readers for the stored tables, with declared schemas (nothing inferred)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ACTION_SCHEMA = (
    "action_id bigint, date string, user_id bigint, session_id string, page_id bigint, action_time string, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, order_category_ids string, "
    "order_product_ids string, pay_category_ids string, pay_product_ids string, city_id bigint"
)
USER_SCHEMA = "user_id bigint, username string, name string, age int, professional string, city string, sex string"
PRODUCT_SCHEMA = "product_id bigint, product_name string, extend_info string"
CITY_SCHEMA = "city_id bigint, city_name string, area string"
TASK_SCHEMA = (
    "task_id bigint, task_name string, create_time string, start_time string, finish_time string, "
    "task_type string, task_status string, task_param string"
)
TOPIC_SCHEMA = "msg_offset bigint, msg_ts timestamp, value string"
WEB_MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_ts timestamp, topic string, msg_key string, "
    "data struct<ip: string, browser: string, source: string, url: string, requestType: string>"
)
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
ORDER_SCHEMA = (
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp, "
    "o_orderpriority string"
)

SCHEMAS = {
    "user_visit_action": ACTION_SCHEMA,
    "user_info": USER_SCHEMA,
    "product_info": PRODUCT_SCHEMA,
    "city_info": CITY_SCHEMA,
    "task": TASK_SCHEMA,
    "ad_click_log": TOPIC_SCHEMA,
    "visit_log": TOPIC_SCHEMA,
    "access_log": TOPIC_SCHEMA,
    "item_log": TOPIC_SCHEMA,
    "user_events": TOPIC_SCHEMA,
    "word_feed": TOPIC_SCHEMA,
    "web_messages": WEB_MESSAGE_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
    "embeddings": EMBEDDING_SCHEMA,
    "labels": LABEL_SCHEMA,
    "orders": ORDER_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    The declared schema only names the columns; Parquet still prunes columns
    and receives pushed filters from whatever the caller selects.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def catalogued_table(spark: SparkSession, root: str, name: str) -> str:
    """Enter a stored table in the catalog, where it stays at its place, and return its name there.

    The name ends in a hash of the place, so tables of other places keep theirs.
    """
    path = table_path(root, name)
    entry = f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    if not spark.catalog.tableExists(entry):
        spark.catalog.createTable(entry, path, "parquet", StructType.fromDDL(SCHEMAS[name]))
    return entry


def read_stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int = 1000, servers: str | None = None,
                      max_records: int | None = None) -> DataFrame:
    """A topic as a stream: from the broker at ``servers``, or else from its landed table.

    Without saved progress both start at the earliest record. A broker's batches
    hold at most ``max_records`` records, those of a table ``files_per_batch`` files.
    """
    if servers:
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", name).option(
            "startingOffsets", "earliest")
        if max_records:
            reader = reader.option("maxOffsetsPerTrigger", max_records)
        return reader.load().selectExpr("offset AS msg_offset", "timestamp AS msg_ts", "CAST(value AS STRING) AS value")
    # the pattern also fits the part files of a table that is a folder
    folder, file = root.rstrip("/"), f"{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{file[:-1]}[{file[-1]}]")
