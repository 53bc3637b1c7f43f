"""Session analysis: per-session summaries, user filters, statistics and sampling.

Sessions are given by the site (``session_id``); no time gap splits them.
The summary is one grouping over the typed rows, with partial aggregation
before the shuffle; every later step works on that much smaller table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.lists import joined
from clickweave.functions.numbers import half_up_ratio
from clickweave.functions.records import pack_fields, record_entries, record_field
from clickweave.functions.lists import id_list
from clickweave.operators.filters import any_of, optional_range, overlaps

SESSION_COLUMNS = ["session_id", "user_id", "start_time", "visit_length", "step_length", "search_keywords",
                   "click_category_ids"]
USER_ATTRIBUTES = ["age", "professional", "city", "sex"]

# Visit-length buckets in seconds (inclusive bounds, None = open) and their column names.
VISIT_BUCKETS = [
    ("time_1s_3s", 1, 3), ("time_4s_6s", 4, 6), ("time_7s_9s", 7, 9), ("time_10s_30s", 10, 30),
    ("time_30s_60s", 31, 60), ("time_1m_3m", 61, 180), ("time_3m_10m", 181, 600),
    ("time_10m_30m", 601, 1800), ("time_30m", 1801, None),
]
# Step-count buckets (inclusive bounds, None = open) and their column names.
STEP_BUCKETS = [
    ("step_1_3", 1, 3), ("step_4_6", 4, 6), ("step_7_9", 7, 9), ("step_10_30", 10, 30),
    ("step_30_60", 31, 60), ("step_60", 61, None),
]
STATS_COLUMNS = ["session_count"] + [b[0] for b in VISIT_BUCKETS] + [b[0] for b in STEP_BUCKETS]


@dataclass(frozen=True)
class SessionFilter:
    """Optional user and session conditions; an absent one applies no filter."""

    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] = field(default_factory=tuple)
    cities: tuple[str, ...] = field(default_factory=tuple)
    sexes: tuple[str, ...] = field(default_factory=tuple)
    keywords: tuple[str, ...] = field(default_factory=tuple)
    category_ids: tuple[int, ...] = field(default_factory=tuple)


def session_aggregate(rows: DataFrame) -> DataFrame:
    """One row per session: user, start, length in seconds and steps, distinct keywords and categories."""
    kw = F.col("search_keyword")
    return rows.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_ts").alias("start_time"),
        ((F.unix_millis(F.max("action_ts")) - F.unix_millis(F.min("action_ts"))) / 1000).cast("bigint")
        .alias("visit_length"),
        F.count(F.lit(1)).alias("step_length"),
        F.array_sort(F.collect_set(F.when(kw != "", kw))).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
    )


def enrich(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Attach age, profession, city and sex; sessions of NULL or unknown users drop out."""
    attrs = users.select("user_id", *USER_ATTRIBUTES)
    return sessions.join(attrs, "user_id", "inner").select(*SESSION_COLUMNS, *USER_ATTRIBUTES)


def filter_condition(params: SessionFilter) -> Column:
    return (
        optional_range("age", params.start_age, params.end_age)
        & any_of("professional", params.professionals)
        & any_of("city", params.cities)
        & any_of("sex", params.sexes)
        & overlaps("search_keywords", params.keywords, "string")
        & overlaps("click_category_ids", params.category_ids, "bigint")
    )


def enrich_and_filter(sessions: DataFrame, users: DataFrame, params: SessionFilter = SessionFilter()) -> DataFrame:
    return enrich(sessions, users).where(filter_condition(params))


def _bucket(c: str, lo: int, hi: int | None) -> Column:
    col = F.col(c)
    return (col >= lo) if hi is None else col.between(lo, hi)


def _stats_aggs() -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("session_count")]
    aggs += [F.count_if(_bucket("visit_length", lo, hi)).alias(name) for name, lo, hi in VISIT_BUCKETS]
    aggs += [F.count_if(_bucket("step_length", lo, hi)).alias(name) for name, lo, hi in STEP_BUCKETS]
    return aggs


def _ratios(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.select(
        *keys, "session_count",
        *[half_up_ratio(name, "session_count").alias(name) for name in STATS_COLUMNS[1:]],
    )


def session_stats(filtered: DataFrame) -> DataFrame:
    """Session count and the share of sessions in each length bucket (one row, also when empty)."""
    return _ratios(filtered.agg(*_stats_aggs()), [])


def daily_session_stats(filtered: DataFrame) -> DataFrame:
    """:func:`session_stats` per UTC start date."""
    counts = filtered.groupBy(F.to_date("start_time").alias("start_date")).agg(*_stats_aggs())
    return _ratios(counts, ["start_date"])


def _strata(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("start_date", F.to_date("start_time")).withColumn("hour", F.hour("start_time"))


def hourly_session_share(sessions: DataFrame) -> DataFrame:
    """Sessions starting in each hour and their share of that day's sessions."""
    hours = _strata(sessions).groupBy("start_date", "hour").agg(F.count(F.lit(1)).alias("sessions"))
    day = Window.partitionBy("start_date")
    return hours.select(
        "start_date", "hour", "sessions",
        F.sum("sessions").over(day).alias("day_sessions"),
    ).withColumn("share", F.col("sessions") / F.col("day_sessions"))


def sample_quotas(sessions: DataFrame, n: int) -> DataFrame:
    """Per (date, hour): ``min(hour_count, hour_count * (n div days) div day_count)``.

    The result has at most 24 rows per calendar day, so it is small by
    construction and safe to broadcast back to the sessions.
    """
    hours = _strata(sessions).groupBy("start_date", "hour").agg(F.count(F.lit(1)).alias("hour_count"))
    day = Window.partitionBy("start_date")
    every = Window.partitionBy()
    with_day = hours.withColumn("day_count", F.sum("hour_count").over(day))
    days = F.size(F.collect_set("start_date").over(every))
    per_day = F.floor(F.lit(n) / days).cast("bigint")
    quota = F.least(F.col("hour_count"), F.floor(F.col("hour_count") * per_day / F.col("day_count")).cast("bigint"))
    return with_day.select("start_date", "hour", quota.alias("quota"))


def session_sample(sessions: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """Exactly ``quota`` sessions per (date, hour), chosen by a seeded hash of the session id."""
    quotas = sample_quotas(sessions, n)
    s = _strata(sessions).join(F.broadcast(quotas), ["start_date", "hour"])
    order = Window.partitionBy("start_date", "hour").orderBy(F.xxhash64(F.lit(seed), "session_id"), "session_id")
    chosen = s.withColumn("_rn", F.row_number().over(order)).where((F.col("_rn") <= n) & (F.col("_rn") <= F.col("quota")))
    return chosen.select(
        "session_id", "start_time",
        joined("search_keywords").alias("search_keywords"),
        joined("click_category_ids").alias("click_category_ids"),
    )


def session_details(rows: DataFrame, chosen_ids: DataFrame) -> DataFrame:
    """Every action of the chosen sessions, once per stored row.

    ``chosen_ids`` is bounded by the sample size plus the top-session count,
    so it is de-duplicated and broadcast.
    """
    ids = F.broadcast(chosen_ids.select("session_id").distinct())
    kept = rows.join(ids, "session_id", "left_semi")
    return kept.select(
        "action_id", "user_id", "session_id", "page_id", "action_ts", "search_keyword", "click_category_id",
        "click_product_id", "order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids",
    )


def export_records(sessions: DataFrame) -> DataFrame:
    """Each session as one ``key=value|...`` text record."""
    record = pack_fields([
        ("sessionid", F.col("session_id")),
        ("searchKeywords", joined("search_keywords")),
        ("clickCategoryIds", joined("click_category_ids")),
        ("visitLength", F.col("visit_length")),
        ("stepLength", F.col("step_length")),
        ("startTime", F.date_format("start_time", "yyyy-MM-dd HH:mm:ss")),
    ])
    return sessions.select("session_id", record.alias("record"))


def import_records(records: DataFrame) -> DataFrame:
    """Typed session columns read back from ``key=value|...`` records."""
    e = record_entries("record")
    parsed = records.select(e.alias("_e"))

    def field(name: str) -> Column:
        return record_field(F.col("_e"), name)

    def as_int(c: Column) -> Column:
        return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))

    keywords = F.coalesce(F.split(field("searchKeywords"), ",", -1), F.array().cast("array<string>"))
    return parsed.select(
        field("sessionid").alias("session_id"),
        keywords.alias("search_keywords"),
        id_list(field("clickCategoryIds")).alias("click_category_ids"),
        as_int(field("visitLength")).alias("visit_length"),
        as_int(field("stepLength")).alias("step_length"),
        F.try_to_timestamp(field("startTime"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("start_time"),
    )


def length_quantiles(sessions: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of visit length and step count (rank error about ``1/accuracy``)."""
    ps = list(probabilities)
    q = sessions.agg(
        F.percentile_approx("visit_length", ps, accuracy).alias("visit_length"),
        F.percentile_approx("step_length", ps, accuracy).alias("step_length"),
    )
    rows = []
    for measure in ("visit_length", "step_length"):
        for i, p in enumerate(ps):
            rows.append(F.struct(F.lit(measure).alias("measure"), F.lit(float(p)).alias("p"),
                                 F.col(measure)[i].cast("bigint").alias("value")))
    return q.select(F.inline(F.array(*rows)))
