"""Stored analysis tasks: JSON parameters read into typed columns.

Each parameter is a JSON array whose element 0 holds the value; lists are
commas inside that value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.jsonfields import json_first_element
from clickweave.functions.lists import id_list, nonempty_or_null, text_list
from clickweave.functions.times import parse_date_text
from clickweave.plans.sessions import SessionFilter

TASK_PARAM_COLUMNS = ["task_id", "task_type", "start_date", "end_date", "start_age", "end_age", "professionals",
                      "cities", "sex", "keywords", "category_ids", "target_page_flow"]


def task_params(tasks: DataFrame) -> DataFrame:
    def value(name: str):
        return json_first_element("task_param", name)

    def integer(name: str):
        v = value(name)
        return F.when(F.trim(v).rlike(r"^[+-]?[0-9]+\z"), F.trim(v).try_cast("int"))

    return tasks.select(
        "task_id", "task_type",
        parse_date_text(value("startDate")).alias("start_date"),
        parse_date_text(value("endDate")).alias("end_date"),
        integer("startAge").alias("start_age"),
        integer("endAge").alias("end_age"),
        nonempty_or_null(text_list(value("professionals"))).alias("professionals"),
        nonempty_or_null(text_list(value("cities"))).alias("cities"),
        value("sex").alias("sex"),
        nonempty_or_null(text_list(value("keywords"))).alias("keywords"),
        nonempty_or_null(id_list(value("categoryIds"))).alias("category_ids"),
        nonempty_or_null(id_list(value("targetPageFlow"))).alias("target_page_flow"),
    )


@dataclass(frozen=True)
class TaskParams:
    task_id: int
    start_date: str
    end_date: str
    session_filter: SessionFilter
    target_page_flow: tuple[int, ...]


def load_task(tasks: DataFrame, task_id: int) -> TaskParams | None:
    """Parameters of one task, or None when it is missing, unreadable or lacks a date.

    The task table is a handful of rows keyed by id; exactly one row comes
    back to the driver, which is what turns it into job parameters.
    """
    rows = task_params(tasks.where(F.col("task_id") == task_id)).limit(1).collect()
    if not rows:
        return None
    r = rows[0]
    if r.start_date is None or r.end_date is None:
        return None
    sex = r.sex if r.sex is not None and r.sex.strip() != "" else None
    flt = SessionFilter(
        start_age=r.start_age, end_age=r.end_age,
        professionals=tuple(r.professionals or ()), cities=tuple(r.cities or ()),
        sexes=(sex,) if sex is not None else (), keywords=tuple(r.keywords or ()),
        category_ids=tuple(r.category_ids or ()),
    )
    return TaskParams(task_id, r.start_date.isoformat(), r.end_date.isoformat(), flt,
                      tuple(r.target_page_flow or ()))
