"""Aggregates: two-stage salted grouping, hot-key detection, distinct text lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sorted_distinct_join(c, sep: str = ",") -> Column:
    """Distinct values sorted and joined with ``sep`` (``''`` when none), as an aggregate."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.array_join(F.array_sort(F.collect_set(col)), sep), F.lit(""))


def salted_count_and_set(df: DataFrame, key: str, set_col: str, n: int = 10, count_name: str = "count",
                         set_name: str = "values", seed: int = 31) -> DataFrame:
    """Count rows and collect distinct ``set_col`` values per key in two stages.

    Stage one groups by (key, salt) so a hot key's rows are spread over ``n``
    tasks; stage two sums the partial counts and unions the partial sets.
    The result equals a plain one-stage grouping for any ``n``.
    """
    salt = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(n))
    partial = (
        df.withColumn("_salt", salt)
        .groupBy(key, "_salt")
        .agg(F.count(F.lit(1)).alias("_n"), F.collect_set(set_col).alias("_s"))
    )
    return partial.groupBy(key).agg(
        F.sum("_n").alias(count_name),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_s")))).alias(set_name),
    )


def hot_keys(df: DataFrame, key: str, fraction: float = 0.1, k: int = 1, seed: int = 7) -> DataFrame:
    """The ``k`` most frequent keys of a Bernoulli sample, with their estimated share of all rows.

    Rows with a NULL key count in the total. Only the sample is grouped, and
    only ``k`` rows are kept (a top-k, not a sort of all keys).
    """
    sample = df.select(key).sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    ranked = (
        counts.where(F.col(key).isNotNull())
        .crossJoin(F.broadcast(total))
        .select(key, (F.col("_n") / F.col("_total")).alias("est_share"))
        .orderBy(F.col("est_share").desc(), F.col(key).asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("est_share").desc(), F.col(key).asc())
    return ranked.withColumn("rank", F.row_number().over(w))
