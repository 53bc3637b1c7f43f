"""Joins: salting for hot keys, cogroup and prefix lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def _row_salt(df: DataFrame, n: int, seed: int) -> F.Column:
    cols = [F.col(c) for c in df.columns]
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(n)).cast("int")


def salted_join(fact: DataFrame, dim: DataFrame, key: str | Sequence[str], n: int = 10, how: str = "inner",
                seed: int = 17) -> DataFrame:
    """Equi-join with every fact row given a salt in ``[0, n)`` and the dimension copied once per salt.

    The salt is a hash of the row, so a repeated task gives the same one. A hot key is spread over ``n`` tasks; each dimension row meets each fact
    row exactly once, so the result equals the plain join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    salted_fact = fact.withColumn(SALT, _row_salt(fact, n, seed))
    copies = dim.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return salted_fact.join(copies, keys + [SALT], how).drop(SALT)


def skew_split_join(fact: DataFrame, dim: DataFrame, key: str, hot_keys: DataFrame, n: int = 100,
                    how: str = "inner", seed: int = 23) -> DataFrame:
    """Join where only the listed hot keys are salted ``n`` ways; other keys join plainly.

    ``hot_keys`` is a small frame with one column named ``key`` (a handful of
    rows, broadcast). Hot fact rows take a row salt; hot dimension rows are
    copied ``n`` times; all other rows use salt 0. One join, no union.
    """
    hot = F.broadcast(hot_keys.select(F.col(key)).distinct().withColumn("_hot", F.lit(True)))
    f = fact.join(hot, key, "left").withColumn(
        SALT, F.when(F.col("_hot"), _row_salt(fact, n, seed)).otherwise(F.lit(0))).drop("_hot")
    d = dim.join(hot, key, "left").withColumn(
        SALT, F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    return f.join(d, [key, SALT], how).drop(SALT)


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str, right_name: str) -> DataFrame:
    """Per key, the list of left values and the list of right values; an absent side is empty.

    Each side is grouped first (partial aggregation before the shuffle), then
    the two groupings are joined on the key.
    """
    lg = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_list(left_value).alias(left_name))
    rg = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_list(right_value).alias(right_name))
    out = lg.join(rg, key, "full")
    return out.select(
        key,
        F.coalesce(F.col(left_name), F.array().cast(lg.schema[left_name].dataType)).alias(left_name),
        F.coalesce(F.col(right_name), F.array().cast(rg.schema[right_name].dataType)).alias(right_name),
    )


def prefix_lookup(df: DataFrame, col: str, entries: Sequence[tuple], out_cols: Sequence[str]) -> DataFrame:
    """First entry (in list order) whose prefix starts ``col``; NULL outputs when none matches.

    ``entries`` is a short parameter list ``(prefix, *values)``. It is turned
    into one ordered CASE expression, so no join and no shuffle is needed.
    """
    result = {name: None for name in out_cols}
    for name_i, name in enumerate(out_cols):
        expr = None
        for entry in entries:
            prefix, values = entry[0], entry[1:]
            cond = F.col(col).startswith(prefix)
            expr = F.when(cond, F.lit(values[name_i])) if expr is None else expr.when(cond, F.lit(values[name_i]))
        result[name] = expr if expr is not None else F.lit(None)
    return df.select(F.col(col), *[result[n].alias(n) for n in out_cols])
