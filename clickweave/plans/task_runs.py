"""Task-driven analyses: read one stored task, run the analysis, append results.

Every written row carries the task id. A task that is missing, has
unreadable JSON or lacks a date writes nothing and returns no rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.context import stored
from clickweave.plans import actions as A
from clickweave.plans import categories as C
from clickweave.plans import funnel as FN
from clickweave.plans import products as P
from clickweave.plans import sessions as S
from clickweave.plans.tasks import load_task
from clickweave.sources.sinks import TableSink
from clickweave.sources.tables import read_table

STATS_SCHEMA = "task_id bigint, " + ", ".join(
    ["session_count bigint"] + [f"{c} double" for c in S.STATS_COLUMNS[1:]])
FUNNEL_SCHEMA = "task_id bigint, step int, from_page bigint, to_page bigint, pv bigint, rate double"
AREA_SCHEMA = ("task_id bigint, area string, area_level string, product_id bigint, city_infos string, "
               "click_count bigint, product_name string, product_status string, rank int")


def _tagged(df: DataFrame, task_id: int) -> DataFrame:
    return df.select(F.lit(task_id).cast("bigint").alias("task_id"), *df.columns)


def session_analysis(spark: SparkSession, root: str, task_id: int, sink: TableSink, n: int = 100, seed: int = 0,
                     k: int = 10) -> DataFrame:
    """Statistics, sample, details, top categories and top sessions of one task's sessions.

    The filtered sessions and their actions feed five outputs, so they are
    persisted (memory and disk) for the length of the run and released after.
    """
    task = load_task(read_table(spark, root, "task"), task_id)
    if task is None:
        return spark.createDataFrame([], STATS_SCHEMA)
    raw = read_table(spark, root, "user_visit_action")
    rows = A.session_rows(raw, task.start_date, task.end_date).persist(StorageLevel.MEMORY_AND_DISK)
    kept = S.enrich_and_filter(S.session_aggregate(rows), read_table(spark, root, "user_info"),
                               task.session_filter).persist(StorageLevel.MEMORY_AND_DISK)
    cached = [kept, rows]
    try:
        stats = stored(_tagged(S.session_stats(kept), task_id), "task-stats")
        sink.append("session_aggr_stat", stats)
        sample = S.session_sample(kept, n, seed).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(sample)
        sink.append("session_random_extract", _tagged(sample, task_id))
        actions = C.actions_of_sessions(rows, kept)
        top = C.top_categories(C.category_counts(actions), k)
        sink.append("top10_category", _tagged(top, task_id))
        top_s = C.top_sessions(actions, top, k).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(top_s)
        sink.append("top10_session", _tagged(top_s, task_id))
        chosen = sample.select("session_id").union(top_s.select("session_id"))
        sink.append("session_detail", _tagged(S.session_details(rows, chosen), task_id))
        return stats
    finally:
        for df in cached:
            df.unpersist()


def page_convert(spark: SparkSession, root: str, task_id: int, sink: TableSink) -> DataFrame:
    """Per-step conversion rates of the task's page flow over its date range."""
    task = load_task(read_table(spark, root, "task"), task_id)
    if task is None or len(task.target_page_flow) < 2:
        return spark.createDataFrame([], FUNNEL_SCHEMA)
    rows = A.session_rows(read_table(spark, root, "user_visit_action"), task.start_date, task.end_date)
    rates = stored(_tagged(FN.page_funnel(spark, rows, task.target_page_flow), task_id), "task-rates")
    sink.append("page_split_convert_rate", rates)
    return rates


def area_top_products(spark: SparkSession, root: str, task_id: int, sink: TableSink, k: int = 3,
                      cities: DataFrame | None = None) -> DataFrame:
    """Top products per area for the task's date range.

    ``cities`` may come from a database (``TableSink.read`` over JDBC); by
    default the stored city table is used.
    """
    task = load_task(read_table(spark, root, "task"), task_id)
    if task is None:
        return spark.createDataFrame([], AREA_SCHEMA)
    city = cities if cities is not None else read_table(spark, root, "city_info")
    clicks = P.area_product_clicks(read_table(spark, root, "user_visit_action"), city, task.start_date,
                                   task.end_date)
    top = stored(_tagged(P.area_top_products(clicks, read_table(spark, root, "product_info"), k), task_id), "task-products")
    sink.append("area_top3_product", top)
    return top
