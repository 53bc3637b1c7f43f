"""Pairs of items that occur in the same basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items of a basket that are paired with each other at a time.
BLOCK_ITEMS = 256


def pair_counts(items: DataFrame, basket: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``item_a, item_b, baskets``: how many baskets hold both items, for each pair with ``item_a < item_b``.

    An item repeated in a basket counts once; a null basket or item is left out.
    A large basket is cut into blocks and each two of its blocks are paired on
    their own, so its pairs come from many tasks and none holds it as a whole.
    """
    held = items.select(F.col(basket).alias("_basket"), F.col(item).alias("_item")).where("_basket is not null and _item is not null").distinct()
    blocks = F.ceil(F.count("*").over(Window.partitionBy("_basket")) / block_items)
    parts = held.withColumn("_blocks", blocks).groupBy("_basket", "_blocks", F.pmod(F.xxhash64("_item"), "_blocks").alias("_block")).agg(
        F.collect_list("_item").alias("_items"))
    meet = parts.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))).groupBy(
        "_basket", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")).agg(
        F.min(F.struct("_block", "_items"))["_items"].alias("_left"), F.max(F.struct("_block", "_items"))["_items"].alias("_right"),
        F.count("*").alias("_n")).where("_low = _high or _n = 2")  # a block may have no items
    # within one block each pair is met twice, once in each order
    pairs = meet.select("_low", "_high", F.explode("_left").alias("a"), "_right").select("_low", "_high", "a", F.explode("_right").alias("b")).where(
        (F.col("_low") != F.col("_high")) | (F.col("a") < F.col("b")))
    return pairs.groupBy(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")).agg(F.count("*").alias("baskets")).where("item_a < item_b")
