"""Salted and split forms equal the plain ones; results survive re-partitioning."""

from pyspark.sql import functions as F

from clickweave import jobs
from clickweave.plans import sessions as S


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_salted_session_join_equals_plain(spark, sf001):
    plain = jobs.session_enrich_filter(spark, sf001)
    for n in (1, 3, 10):
        assert _rows(jobs.salted_session_user_join(spark, sf001, n=n)) == _rows(plain)


def test_skew_split_join_equals_plain(spark, sf001):
    from clickweave.plans.actions import typed_actions
    from clickweave.sources.tables import read_table

    typed = typed_actions(read_table(spark, sf001, "user_visit_action")).select("action_id", "user_id", "session_id",
                                                                                 "action_ts")
    users = read_table(spark, sf001, "user_info").select("user_id", *S.USER_ATTRIBUTES)
    plain = typed.join(users, "user_id").select("action_id", "user_id", "session_id", "action_ts", *S.USER_ATTRIBUTES)
    assert _rows(jobs.skew_split_action_join(spark, sf001, n=7)) == _rows(plain)


def test_salted_counts_equal_plain(spark, sf001):
    from clickweave.sources.tables import read_table

    raw = read_table(spark, sf001, "user_visit_action").where(F.col("click_product_id").isNotNull())
    plain = raw.groupBy(F.col("click_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("clicks"), F.array_sort(F.collect_set("city_id")).alias("city_ids"))
    assert _rows(jobs.salted_product_click_counts(spark, sf001, n=4)) == _rows(plain)


def test_top_categories_survive_repartitioning(spark, sf001):
    base = _rows(jobs.top_categories(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _rows(jobs.top_categories(spark, sf001)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_cogroup_keeps_both_sides(spark, sf001):
    rows = {r.user_id: r for r in jobs.user_action_cogroup(spark, sf001).collect()}
    sessions = jobs.session_aggregate(spark, sf001)
    heavy = sessions.groupBy("user_id").count().orderBy(F.col("count").desc()).first()
    assert len(rows[heavy.user_id].session_ids) == heavy["count"]
    assert all(r.session_ids == sorted(r.session_ids) for r in rows.values())


def test_fully_salted_join_equals_plain(spark, sf001):
    from clickweave.operators.joins import salted_join
    from clickweave.sources.tables import read_table

    sessions = jobs.session_aggregate(spark, sf001).select("session_id", "user_id")
    users = read_table(spark, sf001, "user_info").select("user_id", "age")
    plain = sessions.join(users, "user_id")
    assert _rows(salted_join(sessions, users, "user_id", 5).select(*plain.columns)) == _rows(plain)
