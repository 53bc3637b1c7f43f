"""Which ads, products and days bring customers back.

The reports here follow a user or a cookie over time; each docstring says what
null and repeated rows give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.context import stored
from clickweave.functions.numbers import half_up_ratio
from clickweave.functions.times import parse_iso_seconds
from clickweave.operators.baskets import pair_counts
from clickweave.operators.intime import latest_before, split_visits
from clickweave.operators.ranking import score_bounds, scored, top_n_per_group


def payments(typed: DataFrame) -> DataFrame:
    """``action_id, user_id, action_ts, pay_product_ids`` of each payment of a known user; copies of a row are one payment."""
    paid = typed.where(F.col("user_id").isNotNull() & (F.size("pay_product_ids") > 0))
    return paid.select("action_id", "user_id", "action_ts", "pay_product_ids").dropDuplicates(["action_id"])


def payment_attribution(clicks: DataFrame, paid: DataFrame, days: int = 7) -> DataFrame:
    """Per ad: its clicks, and the payments whose user clicked it last in the ``days`` before, with their distinct users.

    Each click counts, repeated ones too. A payment without such a click is credited to no ad.
    """
    credited = latest_before(paid.select("action_id", "user_id", "action_ts"), clicks.select("user_id", "click_ts", "msg_offset", "ad_id"),
                             "user_id", "action_ts", "click_ts", days * 86_400, "msg_offset")
    by_ad = credited.where("event is not null").groupBy(F.col("event.ad_id").alias("ad_id")).agg(
        F.count("*").alias("payments"), F.count_distinct("user_id").alias("payers"))
    shown = clicks.groupBy("ad_id").agg(F.count("*").alias("clicks"))
    return shown.join(by_ad, "ad_id", "left").na.fill(0, ["payments", "payers"]).select("ad_id", "clicks", "payments", "payers")


def cookie_visits(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each cookie in the visit log, split by ``gap_minutes`` without a view.

    Usable lines have five or seven fields and a readable time. Equal lines are
    one view sent again. An empty cookie is a cookie too.
    """
    fields = F.split("value", r"\|~\|", -1)
    usable = lines.select("value").distinct().where(F.size(fields).isin(5, 7)).select(
        F.element_at(fields, -1).alias("cookie"), parse_iso_seconds(fields[0]).alias("view_ts"))
    visits = split_visits(usable, "cookie", "view_ts", gap_minutes * 60)
    return visits.select("cookie", "visit_start", "visit_end", "views",
                         (F.unix_seconds("visit_end") - F.unix_seconds("visit_start")).alias("visit_seconds"))


def bought_together(rows: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products paid for in most of the same sessions, with their share of its sessions.

    A product counts once in a session, however often it is listed or its row repeated.
    """
    bought = rows.select("session_id", F.explode("pay_product_ids").alias("product_id"))
    pairs = pair_counts(bought, "session_id", "product_id")
    both_ways = pairs.select(F.explode(F.array(
        F.struct(F.col("item_a").alias("product_id"), F.col("item_b").alias("other_id"), F.col("baskets").alias("sessions")),
        F.struct(F.col("item_b").alias("product_id"), F.col("item_a").alias("other_id"), F.col("baskets").alias("sessions")))).alias("p")).select("p.*")
    ranked = top_n_per_group(both_ways, ["product_id"], [F.col("sessions").desc(), F.col("other_id").asc()], k)
    held = bought.distinct().groupBy("product_id").agg(F.count("*").alias("_held"))
    return ranked.join(held, "product_id").select(
        "product_id", "other_id", "sessions", half_up_ratio("sessions", "_held").alias("share"), F.col("rank").cast("int"))


def retention_cohorts(typed: DataFrame) -> DataFrame:
    """For each date of first activity and each later day, how many of the date's new users were active again.

    Repeated rows change nothing; rows without a user are left out.
    """
    active = typed.where(F.col("user_id").isNotNull()).select("user_id", F.to_date("action_ts").alias("day")).distinct()
    first = active.groupBy("user_id").agg(F.min("day").alias("cohort_date"), F.collect_list("day").alias("days"))
    counts = first.select("cohort_date", F.explode("days").alias("day")).groupBy(
        "cohort_date", F.date_diff("day", "cohort_date").alias("day_offset")).agg(F.count("*").alias("active_users"))
    sizes = counts.where("day_offset = 0").select("cohort_date", F.col("active_users").alias("cohort_users"))
    return counts.join(sizes, "cohort_date").select(
        "cohort_date", "day_offset", "cohort_users", "active_users", half_up_ratio("active_users", "cohort_users").alias("retention_rate"))


def value_scores(paid: DataFrame, parts: int = 5) -> DataFrame:
    """Every paying user's last payment, number of payments and items bought, each scored from 1 to ``parts`` among all users.

    A score is 1 plus the share of users with a lower value in ``parts`` steps, so equal values score alike.
    """
    users = paid.groupBy("user_id").agg(F.max("action_ts").alias("last_payment"), F.count("*").alias("payments"),
                                        F.sum(F.size("pay_product_ids")).alias("items"))
    users = stored(users, "user-values")  # ranked three times
    slots = {"recency_score": ("last_payment", F.to_date("last_payment")),
             "frequency_score": ("payments", F.floor(F.log2("payments"))), "volume_score": ("items", F.floor(F.log2("items")))}
    out = users
    for name, (value, slot) in slots.items():
        out = scored(out, value, score_bounds(users, value, slot, parts), name)
    return out.select("user_id", "last_payment", "payments", "items", *slots)
