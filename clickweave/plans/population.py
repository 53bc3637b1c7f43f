"""Yearly population measures: a history built from orders, its summary and projections.

Measures are kept as decimal text in the history (as the stored table
holds them) and read back as numbers for averaging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = ["total_person", "man_num", "man_rate", "women_num", "women_rate", "age", "dead_amount", "being_money",
            "receive_money", "dead_paid", "dead_money"]

# Default yearly increments: each measure grows by the same step from year to year.
DEFAULT_INCREMENTS = [(year, *[float(year - 2012)] * len(MEASURES)) for year in range(2013, 2018)]
SCHEMA = "year int, " + ", ".join(f"{m} double" for m in MEASURES)
SUMMARY_YEAR = 2014


def _text2(c: Column) -> Column:
    """Half-up to two decimals, written as decimal text."""
    return F.round(c.cast("decimal(38,6)"), 2).cast("string")


def history_from_orders(orders: DataFrame) -> DataFrame:
    """One row per order year, every measure as decimal text."""
    total = F.count(F.lit(1))
    man = F.count_if(F.pmod(F.col("o_custkey"), 2) == 1)
    finished = F.col("o_orderstatus") == "F"
    agg = orders.where("o_orderdate is not null").groupBy(F.year("o_orderdate").alias("year")).agg(
        total.alias("t"), man.alias("m"),
        F.avg(F.pmod(F.col("o_custkey"), 60)).alias("age"),
        F.count_if(finished).alias("dead"),
        F.sum("o_totalprice").alias("being"), F.avg("o_totalprice").alias("receive"),
        F.coalesce(F.sum(F.when(finished, F.col("o_totalprice"))), F.lit(0.0)).alias("dead_paid"),
        F.max("o_totalprice").alias("dead_money"),
    )
    return agg.select(
        F.col("year").cast("int"),
        F.col("t").cast("string").alias("total_person"), F.col("m").cast("string").alias("man_num"),
        _text2(F.lit(100) * F.col("m") / F.col("t")).alias("man_rate"),
        (F.col("t") - F.col("m")).cast("string").alias("women_num"),
        _text2(F.lit(100) * (F.col("t") - F.col("m")) / F.col("t")).alias("women_rate"),
        _text2(F.col("age")).alias("age"), F.col("dead").cast("string").alias("dead_amount"),
        _text2(F.col("being")).alias("being_money"), _text2(F.col("receive")).alias("receive_money"),
        _text2(F.col("dead_paid")).alias("dead_paid"), _text2(F.col("dead_money")).alias("dead_money"),
    )


def increments(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else DEFAULT_INCREMENTS, SCHEMA)


def history_means(history: DataFrame) -> DataFrame:
    return history.agg(*[F.avg(F.col(m).cast("double")).alias(m) for m in MEASURES])


def yearly_summary(history: DataFrame, incs: DataFrame) -> DataFrame:
    """The increments, plus one row labelled 2014 holding the history means (matched by name)."""
    means = history_means(history).select(F.lit(SUMMARY_YEAR).cast("int").alias("year"), *MEASURES)
    return incs.unionByName(means)


def projection(history: DataFrame, incs: DataFrame) -> DataFrame:
    """Mean plus increment per future year, with the derived women count and the two rates."""
    means = history_means(history).select(*[F.col(m).alias(f"mean_{m}") for m in MEASURES])
    x = incs.crossJoin(F.broadcast(means))

    def plus(m: str) -> Column:
        return F.col(f"mean_{m}") + F.col(m)

    total = plus("total_person")
    man = plus("man_num")
    return x.select(
        "year", total.alias("total_person"), man.alias("man_num"),
        F.round(F.lit(100.0) * man / total, 2).alias("man_rate"),
        (total - man).alias("women_num"),
        F.round(F.lit(100.0) * plus("women_num") / total, 2).alias("women_rate"),
        (F.round(F.col("mean_age"), 0) + F.col("age")).alias("age"),
        (F.col("mean_dead_amount") - F.col("dead_amount")).alias("dead_amount"),
        plus("being_money").alias("being_money"), plus("receive_money").alias("receive_money"),
        plus("dead_paid").alias("dead_paid"), plus("dead_money").alias("dead_money"),
    )
