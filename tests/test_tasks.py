"""Stored tasks: parameters read from JSON, results appended with the task id, bad tasks write nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from clickweave import jobs
from clickweave.sources.sinks import TableSink


def test_task_params(spark, sf001):
    rows = {r.task_id: r for r in jobs.task_params(spark, sf001).collect()}
    assert rows[2].start_age == 20 and rows[2].professionals == ["engineer", "teacher", "nurse"]
    assert rows[7].start_date == dt.date(2024, 3, 1)
    assert rows[10].keywords is None and rows[10].professionals is None
    assert rows[11].start_date is None and rows[12].start_date is None
    assert rows[5].target_page_flow == [1, 2, 3, 4, 5, 6, 7]


def test_session_analysis_writes_tagged_rows(spark, sf001, tmp_path):
    sink = TableSink(spark, str(tmp_path / "db"))
    stats = jobs.session_analysis_task(spark, sf001, task_id=1, sink=sink, n=3000).collect()
    assert len(stats) == 1 and stats[0].task_id == 1
    whole = jobs.session_stats(spark, sf001).first()
    assert stats[0].session_count == whole.session_count
    for table in ("session_aggr_stat", "session_random_extract", "session_detail", "top10_category", "top10_session"):
        t = sink.read(table)
        assert t.count() > 0 and t.where(F.col("task_id") != 1).count() == 0
    chosen = sink.read("session_random_extract").select("session_id").union(
        sink.read("top10_session").select("session_id")).distinct()
    details = sink.read("session_detail")
    assert details.select("session_id").distinct().count() == chosen.count()


def test_unreadable_tasks_write_nothing(spark, sf001, tmp_path):
    root = str(tmp_path / "db")
    sink = TableSink(spark, root)
    assert jobs.session_analysis_task(spark, sf001, task_id=11, sink=sink).count() == 0
    assert jobs.page_convert_task(spark, sf001, task_id=12, sink=sink).count() == 0
    assert jobs.area_top_products_task(spark, sf001, task_id=99, sink=sink).count() == 0
    assert not os.path.exists(root)


def test_page_task_uses_its_flow(spark, sf001, tmp_path):
    sink = TableSink(spark, str(tmp_path / "db"))
    rows = jobs.page_convert_task(spark, sf001, task_id=6, sink=sink).orderBy("step").collect()
    assert [(r.from_page, r.to_page) for r in rows] == [(2, 3), (3, 2), (2, 3), (3, 4)]
    assert rows[0].pv == rows[2].pv
    assert sink.read("page_split_convert_rate").count() == 4
