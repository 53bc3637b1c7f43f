"""Physical plans: no Python evaluation, filters reach the scan, top-k nodes are used."""

import re

from clickweave import jobs


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_reports_stay_in_the_jvm(spark, sf001):
    for name in ("session_stats", "top_sessions", "page_funnel", "area_top_products", "ad_running_stats",
                 "stream_pv_uv", "text_tfidf", "item_log_stream"):
        p = plan(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in p and "PythonUDF" not in p, name


def test_date_filter_is_pushed_to_the_scan(spark, sf001):
    p = plan(jobs.session_aggregate(spark, sf001))
    assert "GreaterThanOrEqual(date,2024-03-01)" in p and "LessThanOrEqual(date,2024-03-30)" in p
    assert "IsNotNull(session_id)" in p


def test_top_k_plans(spark, sf001):
    assert "TakeOrderedAndProject" in plan(jobs.top_categories(spark, sf001))
    assert "WindowGroupLimit" in plan(jobs.top_sessions(spark, sf001))
    assert "WindowGroupLimit" in plan(jobs.area_top_products(spark, sf001))


def test_projection_is_pruned(spark, sf001):
    p = plan(jobs.area_product_clicks(spark, sf001))
    assert "ReadSchema: struct<date:string,click_product_id:bigint,city_id:bigint>" in p


def test_counted_words_are_dealt_once(spark, sf001):
    p = plan(jobs.text_tfidf(spark, sf001))
    assert "hashpartitioning(doc_id" in p and not re.search(r"hashpartitioning\(doc_id#\d+L?, word", p)


def test_no_task_tables_the_words_of_all_its_documents(spark, sf001):
    assert not re.search(r"keys=\[doc_id#\d+L?, word", plan(jobs.text_tfidf(spark, sf001)))


def test_action_copies_are_sorted_after_dealing(spark, sf001):
    p = plan(jobs.traffic_cube(spark, sf001))
    assert "Sort [action_id" in p and "Sort" not in p[p.rindex("hashpartitioning(action_id"):].split("city_info")[0]


def test_cube_shuffles_each_table_of_users_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse shows only after a run
    try:
        p = plan(jobs.traffic_cube(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    dealt = [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"- Exchange hashpartitioning\((.*?user_id#\d+L?), \d+\)", p)]
    assert "event_date, area, category_id, user_id" in dealt and len(dealt) == len(set(dealt)) == 8
