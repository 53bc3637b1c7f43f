"""What the site's visitors did, by day, area, category and search phrase.

Rows equal in ``action_id`` are copies of one action and count once.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.numbers import half_up_ratio

CUBE_DIMENSIONS = {"by_date": "event_date", "by_area": "area", "by_category": "category_id"}
MENTION_KINDS = ["clicks", "orders", "pays"]


def category_mentions(rows: DataFrame) -> DataFrame:
    """One row per category that an action clicked, ordered or paid for, as often as it is listed; ``kind`` tells which."""
    def of_kind(kind: str, ids: Column) -> Column:
        return F.transform(ids, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("category_id")))

    mentions = F.concat(of_kind("clicks", F.array_compact(F.array("click_category_id"))),
                        of_kind("orders", F.col("order_category_ids")), of_kind("pays", F.col("pay_category_ids")))
    touched = rows.select("action_id", "user_id", "city_id", F.to_date("action_ts").alias("event_date"), mentions.alias("_m")).where(F.size("_m") > 0)
    # dropping copies sorts the rows, which is done on the evenly dealt ones rather than on those of a whole file
    # dropDuplicates would do the same, but plans that use its rows several times can't share what they shuffle after it
    once = touched.repartition("action_id").groupBy("action_id").agg(*[F.first(c).alias(c) for c in touched.columns[1:]])
    return once.select("user_id", "city_id", "event_date", F.inline("_m"))


def traffic_cube(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks, orders, payments and distinct users for every choice of date, area and category, from none to all three.

    ``by_*`` tell which are chosen; the others are null. A null, unknown or
    unplaced city gives the null area, a value like any other. Mentions are
    added up per user first, and each choice is grouped by itself, so that no
    task holds the groups of all eight at once. It starts from the users of a
    choice with one dimension more, which are fewer than those of all three.
    """
    placed = category_mentions(rows).join(cities.select("city_id", "area"), "city_id", "left")
    per_user = placed.groupBy(*CUBE_DIMENSIONS.values(), "user_id").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in MENTION_KINDS])
    sums = [F.sum(kind).alias(kind) for kind in MENTION_KINDS]

    dimensions = tuple(CUBE_DIMENSIONS.values())
    users = {dimensions: per_user}
    for n in reversed(range(len(dimensions))):
        for chosen in combinations(dimensions, n):
            finer = next(c for c in users if len(c) == n + 1 and {*chosen} < {*c})
            users[chosen] = users[finer].groupBy(*chosen, "user_id").agg(*sums)

    def of_choice(chosen: tuple[str, ...]) -> DataFrame:
        # without any mention Spark still gives a total, of nothing
        figures = users[chosen].groupBy(*chosen).agg(*sums, F.count("user_id").alias("users")).where("clicks is not null")
        return figures.select(
            *[F.lit(c in chosen).alias(name) for name, c in CUBE_DIMENSIONS.items()],
            *[(F.col(c) if c in chosen else F.lit(None).cast(per_user.schema[c].dataType)).alias(c) for c in dimensions],
            *MENTION_KINDS, "users")

    return reduce(DataFrame.unionByName, map(of_choice, users))


def search_phrase(c: str = "search_keyword") -> Column:
    """The keyword without outer spaces and in lower case, letter by letter: a sigma has one lower form, wherever it stands."""
    return F.lower(F.translate(F.trim(c), "Σ", "σ"))


def search_effectiveness(rows: DataFrame) -> DataFrame:
    """For each search phrase, how many of its searches led to a product click before the session's next search.

    ``mean_seconds`` is the mean time to the first such click, null if there is none.
    """
    steps = rows.select("session_id", "action_ts", "action_id", search_phrase().alias("phrase"), F.col("click_product_id").isNotNull().alias("_click"))
    steps = steps.withColumn("_search", F.coalesce(F.col("phrase") != "", F.lit(False))).where("_search or _click")
    order = Window.partitionBy("session_id").orderBy("action_ts", "action_id")
    once = steps.withColumn("_copy", F.coalesce(F.lag("action_id").over(order) == F.col("action_id"), F.lit(False))).where("not _copy")
    # only searches and clicks are left, so the next row alone decides
    wait = F.when(F.lead("_click").over(order), F.unix_micros(F.lead("action_ts").over(order)) - F.unix_micros("action_ts"))
    searches = once.withColumn("_wait", wait).where("_search")
    counts = searches.groupBy("phrase").agg(F.count("*").alias("searches"), F.count_distinct("session_id").alias("sessions"),
                                            F.count("_wait").alias("answered"), (F.avg("_wait") / 1e6).alias("mean_seconds"))
    return counts.select("phrase", "searches", "sessions", "answered", half_up_ratio("answered", "searches").alias("click_rate"), "mean_seconds")
