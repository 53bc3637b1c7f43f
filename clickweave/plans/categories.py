"""Category and product counts over the actions of selected sessions.

Clicks, orders and payments are turned into one stream of tagged ids with a
single ``inline`` and counted in one conditional aggregate, instead of three
separate counts joined together. Partial aggregation runs before the
shuffle, so a hot category costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.numbers import half_up_ratio
from clickweave.operators.ranking import top_k, top_n_per_group

CLICK, ORDER, PAY = 0, 1, 2
#: What the counts and rankings of categories read.
CATEGORY_COLUMNS = ["click_category_id", "order_category_ids", "pay_category_ids"]


def actions_of_sessions(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows whose session is in ``sessions`` (a semi-join; the session table is not copied)."""
    return rows.join(sessions.select("session_id"), "session_id", "left_semi")


def _tagged(click: str, orders: str, pays: str, name: str) -> Column:
    def tag(kind: int):
        return lambda x: F.struct(x.alias(name), F.lit(kind).alias("kind"))

    click_arr = F.filter(F.array(F.col(click)), lambda x: x.isNotNull())
    return F.concat(
        F.transform(click_arr, tag(CLICK)),
        F.transform(F.col(orders), tag(ORDER)),
        F.transform(F.col(pays), tag(PAY)),
    )


def tagged_ids(rows: DataFrame, click: str, orders: str, pays: str, name: str) -> DataFrame:
    """One row per clicked id and per element of the order and pay lists, with its kind."""
    return rows.select(F.inline(_tagged(click, orders, pays, name)))


def kind_counts(tagged: DataFrame, name: str, names=("click_count", "order_count", "pay_count")) -> DataFrame:
    return tagged.groupBy(name).agg(
        F.count_if(F.col("kind") == CLICK).alias(names[0]),
        F.count_if(F.col("kind") == ORDER).alias(names[1]),
        F.count_if(F.col("kind") == PAY).alias(names[2]),
    )


def category_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category; repeats count each time."""
    tagged = tagged_ids(actions, "click_category_id", "order_category_ids", "pay_category_ids", "category_id")
    return kind_counts(tagged, "category_id")


def touched_categories(actions: DataFrame) -> DataFrame:
    """Every category clicked, ordered or paid for, once."""
    tagged = tagged_ids(actions, "click_category_id", "order_category_ids", "pay_category_ids", "category_id")
    return tagged.select("category_id").distinct()


def top_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` categories by clicks, orders, payments (descending), then id."""
    order = [F.col("click_count").desc(), F.col("order_count").desc(), F.col("pay_count").desc(),
             F.col("category_id").asc()]
    return top_k(counts, order, k).select("category_id", "click_count", "order_count", "pay_count",
                                          F.col("rank").cast("int"))


def top_sessions(actions: DataFrame, top: DataFrame, k: int = 10) -> DataFrame:
    """Per top category, the ``k`` sessions with most clicks on it (ties by session id).

    The top-category list has at most ``k`` rows and is broadcast; the
    per-group limit runs partially before the shuffle.
    """
    cats = F.broadcast(top.select(F.col("category_id").alias("click_category_id")))
    clicks = actions.join(cats, "click_category_id", "left_semi")
    counts = clicks.groupBy(F.col("click_category_id").alias("category_id"), "session_id").agg(
        F.count(F.lit(1)).alias("click_count"))
    ranked = top_n_per_group(counts, ["category_id"], [F.col("click_count").desc(), F.col("session_id").asc()], k)
    return ranked.select("category_id", "session_id", "click_count", F.col("rank").cast("int"))


def product_conversion(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: clicks, orders, payments, order-per-click and pay-per-order rates, and its name."""
    tagged = tagged_ids(rows, "click_product_id", "order_product_ids", "pay_product_ids", "product_id")
    counts = kind_counts(tagged, "product_id", ("clicks", "orders", "pays"))
    named = counts.join(products.select("product_id", "product_name"), "product_id", "left")
    return named.select(
        "product_id", "product_name", "clicks", "orders", "pays",
        half_up_ratio("orders", "clicks").alias("order_rate"),
        half_up_ratio("pays", "orders").alias("pay_rate"),
    )
