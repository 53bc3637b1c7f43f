"""Regional product rankings.

Clicks are counted per (area, product) with partial aggregation, then the
products of each area are ranked with a per-group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.jsonfields import has_extra_keys, product_status, status_label
from clickweave.operators.aggregates import sorted_distinct_join
from clickweave.operators.ranking import top_n_per_group

# Area names and the level each one is reported under; every other area is 'D Level'.
AREA_LEVELS = {
    "China North": "A Level", "China East": "A Level",
    "China South": "B Level", "China Middle": "B Level",
    "West North": "C Level", "West South": "C Level",
}


def area_level(c: str = "area") -> Column:
    expr = None
    for area, level in AREA_LEVELS.items():
        cond = F.col(c) == area
        expr = F.when(cond, level) if expr is None else expr.when(cond, level)
    return expr.otherwise("D Level")


def area_product_clicks(raw: DataFrame, cities: DataFrame, start_date: str, end_date: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Clicks per (area, product) in a load-date range, with the distinct ``id:name`` of the cities.

    Columns of ``raw`` named in ``by``, such as the load date, are counted apart.
    """
    clicks = raw.where(F.col("date").between(start_date, end_date) & F.col("click_product_id").isNotNull())
    located = clicks.select(*by, "city_id", "click_product_id").join(
        cities.select("city_id", "city_name", "area"), "city_id", "inner")
    label = F.concat(F.col("city_id").cast("string"), F.lit(":"), F.coalesce("city_name", F.lit("null")))
    return located.groupBy(*by, "area", F.col("click_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("click_count"),
        sorted_distinct_join(label).alias("city_infos"),
    )


def area_top_products(area_clicks: DataFrame, products: DataFrame, k: int = 3, by: tuple[str, ...] = ()) -> DataFrame:
    """Top ``k`` known products per area by clicks, with area level and ownership labels; ranked apart for each value of ``by``."""
    known = area_clicks.join(products.select("product_id", "product_name", "extend_info"), "product_id", "inner")
    ranked = top_n_per_group(known, [*by, "area"], [F.col("click_count").desc(), F.col("product_id").asc()], k)
    return ranked.select(
        *by, "area", area_level("area").alias("area_level"), "product_id", "city_infos", "click_count",
        "product_name", status_label("extend_info").alias("product_status"), F.col("rank").cast("int"),
    )


def product_status_table(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        product_status("extend_info").alias("product_status"),
        has_extra_keys("extend_info").alias("has_extra_keys"),
    )
