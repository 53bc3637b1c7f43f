"""Page-flow conversion: adjacent page pairs per session and step rates.

Pairs come from ``lag`` over each session in time order, so the only
shuffle is by session id; the flow's steps are a parameter-sized table that
is broadcast into the count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.numbers import half_up_ratio

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def flow_steps(spark: SparkSession, flow: Sequence[int]) -> DataFrame:
    rows = [(i, int(flow[i - 1]), int(flow[i])) for i in range(1, len(flow))]
    return spark.createDataFrame(rows, "step int, from_page bigint, to_page bigint")


def page_pairs(rows: DataFrame) -> DataFrame:
    """(previous page, page) for every row after the first of its session."""
    w = Window.partitionBy("session_id").orderBy("action_ts", "action_id")
    return rows.select(F.lag("page_id").over(w).alias("from_page"), F.col("page_id").alias("to_page"))


def page_transitions(spark: SparkSession, rows: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Per flow step, the number of direct moves from its first page to its second."""
    steps = flow_steps(spark, flow)
    pairs = page_pairs(rows).where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())
    wanted = F.broadcast(steps.select("from_page", "to_page").distinct())
    counts = pairs.join(wanted, ["from_page", "to_page"], "left_semi").groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("pv"))
    return (steps.join(F.broadcast(counts), ["from_page", "to_page"], "left")
            .select("step", "from_page", "to_page", F.coalesce("pv", F.lit(0)).cast("bigint").alias("pv")))


def page_funnel(spark: SparkSession, rows: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Step rates: step 1 over views of the first page, later steps over the previous step's count."""
    transitions = page_transitions(spark, rows, flow)
    views = rows.where(F.col("page_id") == int(flow[0])).agg(F.count(F.lit(1)).alias("views"))
    prev = F.lag("pv").over(Window.orderBy("step"))
    with_den = transitions.crossJoin(F.broadcast(views)).withColumn(
        "_den", F.when(F.col("step") == 1, F.col("views")).otherwise(prev))
    return with_den.select("step", "from_page", "to_page", "pv", half_up_ratio("pv", "_den").alias("rate"))


def session_funnel(rows: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Step rates in events and in sessions: a session completes a step only after all earlier ones.

    ``pv`` and ``rate`` are those of :func:`page_funnel`. For each session the
    earliest row that completes step 1 is found, then the earliest later one that
    completes step 2, and so on; other pages may lie between. Only rows that can
    matter to the flow are kept after the pairs are made.
    """
    pages = [int(p) for p in flow]
    n = len(pages) - 1
    order = Window.partitionBy("session_id").orderBy("action_ts", "action_id")
    moves = rows.select("session_id", "page_id", F.lag("page_id").over(order).alias("_from"), F.row_number().over(order).alias("_at"))
    is_step = [F.coalesce((F.col("_from") == a) & (F.col("page_id") == b), F.lit(False)) for a, b in zip(pages, pages[1:])]
    hits = moves.where(reduce(or_, is_step, F.col("page_id") == pages[0]))
    session = Window.partitionBy("session_id")
    for i, step in enumerate(is_step):
        later = step if i == 0 else step & (F.col("_at") > F.col(f"_done{i - 1}"))
        hits = hits.withColumn(f"_done{i}", F.min(F.when(later, F.col("_at"))).over(session))
    starts = F.col("page_id") == pages[0]
    per_session = hits.groupBy("session_id").agg(
        F.count_if(starts).alias("_views"), *[F.count_if(s).alias(f"_pv{i}") for i, s in enumerate(is_step)],
        *[F.max(f"_done{i}").alias(f"_done{i}") for i in range(n)])
    total = per_session.agg(
        F.coalesce(F.sum("_views"), F.lit(0)).alias("pv_before"), F.count_if(F.col("_views") > 0).alias("sessions_before"),
        *[F.coalesce(F.sum(f"_pv{i}"), F.lit(0)).alias(f"_pv{i}") for i in range(n)], *[F.count(f"_done{i}").alias(f"_done{i}") for i in range(n)])
    steps = []
    for i in range(n):
        pv_before, sessions_before = (F.col("pv_before"), F.col("sessions_before")) if i == 0 else (F.col(f"_pv{i - 1}"), F.col(f"_done{i - 1}"))
        steps.append(F.struct(
            F.lit(i + 1).alias("step"), F.lit(pages[i]).cast("bigint").alias("from_page"), F.lit(pages[i + 1]).cast("bigint").alias("to_page"),
            F.col(f"_pv{i}").alias("pv"), half_up_ratio(F.col(f"_pv{i}"), pv_before).alias("rate"),
            F.col(f"_done{i}").alias("sessions"), half_up_ratio(F.col(f"_done{i}"), sessions_before).alias("session_rate")))
    return total.select(F.inline(F.array(*steps)))
