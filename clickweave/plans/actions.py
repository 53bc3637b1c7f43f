"""Typed loading of the raw action table.

Raw actions carry text times in two layouts, packed id lists and a text
load date. Every downstream report starts from the typed form produced
here, so parsing happens once per scan and entirely in built-in
expressions (whole-stage codegen, no Python).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.lists import id_list
from clickweave.functions.times import parse_action_time, parse_date_text

TYPED_COLUMNS = [
    "action_id", "action_date", "user_id", "session_id", "page_id", "action_ts", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids", "pay_category_ids",
    "pay_product_ids", "city_id",
]
LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def with_parsed_time(raw: DataFrame) -> DataFrame:
    return raw.withColumn("action_ts", parse_action_time("action_time"))


def to_typed(parsed: DataFrame) -> DataFrame:
    """Typed columns from rows that already carry ``action_ts``."""
    cols = []
    for name in TYPED_COLUMNS:
        if name == "action_date":
            cols.append(parse_date_text("date").alias(name))
        elif name in LIST_COLUMNS:
            cols.append(id_list(name).alias(name))
        else:
            cols.append(F.col(name))
    return parsed.select(*cols)


def typed_actions(raw: DataFrame) -> DataFrame:
    """Rows whose time parses, typed; repeated rows stay repeated.

    The parsed time is produced by exploding a zero-or-one element array, so
    the parse runs once per row: a plain ``where(action_ts IS NOT NULL)``
    would be pushed below the projection and parse every row twice. Filters
    the caller put on raw columns still reach the scan.
    """
    parsed_once = F.filter(F.array(parse_action_time("action_time")), lambda t: t.isNotNull())
    parsed = raw.select("*", F.explode(parsed_once).alias("action_ts"))
    return to_typed(parsed)


def rejected_actions(raw: DataFrame) -> DataFrame:
    """Rows whose time does not parse, unchanged."""
    parsed = with_parsed_time(raw)
    return parsed.where(F.col("action_ts").isNull()).drop("action_ts")


def session_rows(raw: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Typed rows of one load-date range (both ends inclusive) that belong to a session.

    The date and session predicates are on raw columns, so they reach the
    Parquet scan as pushed filters.
    """
    kept = raw.where(F.col("date").between(start_date, end_date) & F.col("session_id").isNotNull())
    return typed_actions(kept)


def write_typed_actions(raw: DataFrame, typed_path: str, reject_path: str) -> dict[str, int]:
    """Write the typed table partitioned by ``action_date`` and the rejects unchanged; return the counts.

    A writing task sorts its rows by date, so they are first dealt to tasks by date,
    a large date to several: what one task sorts doesn't grow with the files read.
    The counts are read back from the two written tables, where Parquet
    answers a row count from file footers without scanning the data.
    """
    spark = raw.sparkSession
    typed_actions(raw).hint("rebalance", F.col("action_date")).write.mode("overwrite").partitionBy("action_date").parquet(typed_path)
    rejected_actions(raw).write.mode("overwrite").parquet(reject_path)
    kept = spark.read.parquet(typed_path).count()
    rejected = spark.read.parquet(reject_path).count()
    return {"read": kept + rejected, "kept": kept, "rejected": rejected}


def time_keys_table(typed: DataFrame) -> DataFrame:
    """Date, hour and minute keys of each typed action, and whether it was loaded late."""
    from clickweave.functions.times import time_keys

    keys = time_keys("action_ts")
    return typed.select(
        "action_id",
        *[expr.alias(name) for name, expr in keys.items()],
        F.when(F.col("action_date").isNotNull(), F.col("action_date") > keys["event_date"]).alias("late_load"),
    )


def rank_in_session(typed: DataFrame) -> DataFrame:
    """Position of each action in its session by time, then action id."""
    from pyspark.sql import Window

    rows = typed.where(F.col("session_id").isNotNull())
    ordered = Window.partitionBy("session_id").orderBy("action_ts", "action_id")
    whole = Window.partitionBy("session_id")
    return rows.select(
        "action_id", "session_id", "action_ts",
        F.row_number().over(ordered).alias("step"),
        F.count(F.lit(1)).over(whole).alias("steps_in_session"),
    )


def daily_distinct_counts(raw: DataFrame) -> DataFrame:
    """Per load date: actions, and exact distinct users, sessions and clicked products."""
    return raw.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("click_product_id").alias("clicked_products"),
    )
