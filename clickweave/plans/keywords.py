"""Frequent search keywords.

Keywords are counted with partial aggregation before the shuffle (a hot
keyword costs one partial row per task), and every keyword holding at least
``share`` of all searches is reported with its count. Counts are exact, so
the report meets any error bound; the threshold sits between "must report"
(above 5%) and "must not report" (below 1%).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_keywords(raw: DataFrame, share: float = 0.03) -> DataFrame:
    kw = raw.where(F.col("search_keyword").isNotNull() & (F.col("search_keyword") != ""))
    counts = kw.groupBy(F.col("search_keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("est_count"))
    total = kw.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("est_count") >= F.lit(share) * F.col("_n")).select(
        "keyword", "est_count")
