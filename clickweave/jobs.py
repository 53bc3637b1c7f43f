"""Runnable reports: each function reads the stored tables under ``root``
and returns the report as a DataFrame (lazily; the caller decides the sink).

Defaults are the ones a routine daily run uses; every parameter can be
overridden.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.aggregates import hot_keys, salted_count_and_set
from clickweave.operators.joins import cogroup, skew_split_join
from clickweave.operators.sampling import bernoulli_sample, random_split
from clickweave.plans import actions as A
from clickweave.plans import categories as C
from clickweave.plans import customers as CU
from clickweave.plans import funnel as FN
from clickweave.plans import keywords as KW
from clickweave.plans import products as P
from clickweave.plans import recommend as RC
from clickweave.plans import restated as RS
from clickweave.plans import sessions as S
from clickweave.plans import task_runs
from clickweave.plans import tasks as T
from clickweave.plans import traffic as TR
from clickweave.context import fresh_dir, stored
from clickweave.plans import ml as ML
from clickweave.plans import population as POP
from clickweave.plans import text as TX
from clickweave.sources.sinks import TableSink
from clickweave.sources.tables import catalogued_table, read_stream_table, read_table
from clickweave.streaming import ads as AD
from clickweave.streaming import intake as IN
from clickweave.streaming import logs as LG
from clickweave.streaming.runner import write_aggregate, write_outputs

START, END = "2024-03-01", "2024-03-30"
ACTION_KEYS = ["action_id", "session_id", "action_time"]


def _raw(spark, root):
    return read_table(spark, root, "user_visit_action")


def _users(spark, root):
    return read_table(spark, root, "user_info")


def session_rows(spark, root, start_date=START, end_date=END) -> DataFrame:
    """Typed action rows of a load-date range that belong to a session."""
    return A.session_rows(_raw(spark, root), start_date, end_date)


def sessions(spark, root, start_date=START, end_date=END) -> DataFrame:
    """Per-session summaries of a load-date range."""
    return S.session_aggregate(session_rows(spark, root, start_date, end_date))


def filtered_sessions(spark, root, start_date=START, end_date=END, params: S.SessionFilter = S.SessionFilter()):
    """Sessions of known users that pass the given filter, with user attributes."""
    return S.enrich_and_filter(sessions(spark, root, start_date, end_date), _users(spark, root), params)


# ---- actions -------------------------------------------------------------

def actions_typed_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Actions whose time parses, with typed times, dates and id lists, written by date; rejects and counts go beside them."""
    store = store or fresh_dir(spark, "typed-actions")
    counts = A.write_typed_actions(_raw(spark, root), f"{store}/actions", f"{store}/rejects")
    spark.createDataFrame([counts]).write.mode("overwrite").parquet(f"{store}/counts")
    typed = A.typed_actions(_raw(spark, root))
    return spark.read.schema(typed.schema).parquet(f"{store}/actions").select(*typed.columns)


def action_time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Date, hour and minute keys of every typed action, and whether it was loaded late."""
    return A.time_keys_table(A.typed_actions(_raw(spark, root)))


def action_rank_in_session(spark: SparkSession, root: str) -> DataFrame:
    """Each action's position in its session by time, and the session's size."""
    return A.rank_in_session(A.typed_actions(_raw(spark, root)))


def action_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of the raw action rows."""
    return bernoulli_sample(_raw(spark, root), fraction, seed, ACTION_KEYS)


def action_random_split(spark: SparkSession, root: str, weights: Sequence[float] = (0.7, 0.3), seed: int = 42):
    """Every action assigned to one of two parts at random by the given weights."""
    return random_split(_raw(spark, root).select(*ACTION_KEYS), weights, seed, ACTION_KEYS).select("action_id", "session_id", "part")


def daily_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Actions and exact distinct users, sessions and clicked products per load date."""
    return A.daily_distinct_counts(_raw(spark, root))


def hot_user_detect(spark: SparkSession, root: str, fraction: float = 0.1, k: int = 1, seed: int = 7) -> DataFrame:
    """The most frequent users of a sample, with their estimated share of all actions."""
    return hot_keys(_raw(spark, root), "user_id", fraction, k, seed).select(
        "user_id", "est_share", F.col("rank").cast("int"))


# ---- sessions ------------------------------------------------------------

def session_aggregate(spark: SparkSession, root: str, start_date=START, end_date=END) -> DataFrame:
    """One summary row per session."""
    return sessions(spark, root, start_date, end_date)


def session_enrich_filter(spark: SparkSession, root: str, start_date=START, end_date=END,
                          params: S.SessionFilter = S.SessionFilter()) -> DataFrame:
    """Sessions of known users with their attributes, kept when they pass the filter."""
    return filtered_sessions(spark, root, start_date, end_date, params)


def session_stats(spark: SparkSession, root: str, start_date=START, end_date=END,
                  params: S.SessionFilter = S.SessionFilter()) -> DataFrame:
    """Session count and visit-length and step-count bucket ratios."""
    return S.session_stats(filtered_sessions(spark, root, start_date, end_date, params))


def daily_session_stats(spark: SparkSession, root: str, start_date=START, end_date=END,
                        params: S.SessionFilter = S.SessionFilter()) -> DataFrame:
    """Session statistics per start date."""
    return S.daily_session_stats(filtered_sessions(spark, root, start_date, end_date, params))


def hourly_session_share(spark: SparkSession, root: str, start_date=START, end_date=END) -> DataFrame:
    """Sessions starting in each hour and their share of the day."""
    return S.hourly_session_share(sessions(spark, root, start_date, end_date))


def session_sample(spark: SparkSession, root: str, n: int = 100, seed: int = 0, start_date=START, end_date=END,
                   params: S.SessionFilter = S.SessionFilter()) -> DataFrame:
    """A repeatable sample of sessions, equal per day and proportional per hour."""
    return S.session_sample(filtered_sessions(spark, root, start_date, end_date, params), n, seed)


def category_counts(spark: SparkSession, root: str, start_date=START, end_date=END,
                    params: S.SessionFilter = S.SessionFilter()) -> DataFrame:
    """Clicks, orders and payments per category over the kept sessions' actions."""
    rows = session_rows(spark, root, start_date, end_date)
    kept = filtered_sessions(spark, root, start_date, end_date, params)
    return C.category_counts(C.actions_of_sessions(rows, kept))


def touched_categories(spark: SparkSession, root: str, start_date=START, end_date=END,
                       params: S.SessionFilter = S.SessionFilter()) -> DataFrame:
    """Every category the kept sessions clicked, ordered or paid for."""
    rows = session_rows(spark, root, start_date, end_date)
    kept = filtered_sessions(spark, root, start_date, end_date, params)
    return C.touched_categories(C.actions_of_sessions(rows, kept))


def top_categories(spark: SparkSession, root: str, k: int = 10, start_date=START, end_date=END,
                   params: S.SessionFilter = S.SessionFilter()) -> DataFrame:
    """The first k categories by clicks, orders and payments."""
    return C.top_categories(category_counts(spark, root, start_date, end_date, params), k)


def top_sessions(spark: SparkSession, root: str, k: int = 10, start_date=START, end_date=END,
                 params: S.SessionFilter = S.SessionFilter()) -> DataFrame:
    """Per top category, the k sessions that clicked it most."""
    kept = stored(C.actions_of_sessions(session_rows(spark, root, start_date, end_date), filtered_sessions(
        spark, root, start_date, end_date, params)).select("session_id", *C.CATEGORY_COLUMNS), "session-actions")
    return C.top_sessions(kept, C.top_categories(C.category_counts(kept), k), k)


def session_details(spark: SparkSession, root: str, n: int = 100, seed: int = 0, k: int = 10, start_date=START,
                    end_date=END, params: S.SessionFilter = S.SessionFilter()) -> DataFrame:
    """Every action of the sampled and top sessions, once each."""
    rows = session_rows(spark, root, start_date, end_date)
    kept_sessions = stored(filtered_sessions(spark, root, start_date, end_date, params), "kept-sessions")
    kept = stored(C.actions_of_sessions(rows, kept_sessions), "session-actions")
    chosen = S.session_sample(kept_sessions, n, seed).select("session_id").unionByName(
        C.top_sessions(kept, C.top_categories(C.category_counts(kept), k), k).select("session_id"))
    return S.session_details(kept, chosen)


def session_kv_export(spark: SparkSession, root: str, start_date=START, end_date=END) -> DataFrame:
    """Each session summary as one key=value text record."""
    return S.export_records(sessions(spark, root, start_date, end_date))


def session_kv_import(spark: SparkSession, root: str, start_date=START, end_date=END) -> DataFrame:
    """Exported key=value session records read back into typed columns."""
    return S.import_records(session_kv_export(spark, root, start_date, end_date))


def session_length_quantiles(spark: SparkSession, root: str, start_date=START, end_date=END) -> DataFrame:
    """Approximate median and tail quantiles of session length and steps."""
    return S.length_quantiles(sessions(spark, root, start_date, end_date))


def user_action_cogroup(spark: SparkSession, root: str, start_date=START, end_date=END) -> DataFrame:
    """Per user, the user's sessions and profile name, users from either side kept."""
    left = sessions(spark, root, start_date, end_date).select("user_id", "session_id")
    right = _users(spark, root).select("user_id", F.struct("name").alias("_name"))
    grouped = cogroup(left, right, "user_id", "session_id", "_name", "session_ids", "_names")
    return grouped.select("user_id", F.array_sort("session_ids").alias("session_ids"),
                          F.transform("_names", lambda s: s["name"]).alias("names"))


def salted_session_user_join(spark: SparkSession, root: str, n: int = 10, hot: int = 1, start_date=START,
                             end_date=END) -> DataFrame:
    """Sessions joined to users with the heaviest users' sessions spread ``n`` ways.

    Only the hot users' profile rows are copied (``n`` times each); every
    other session joins plainly, so the result is exactly the plain join.
    """
    sess = sessions(spark, root, start_date, end_date)
    attrs = _users(spark, root).select("user_id", *S.USER_ATTRIBUTES)
    hottest = hot_keys(sess.select("user_id"), "user_id", 0.1, hot).select("user_id")
    joined = skew_split_join(sess, attrs, "user_id", hottest, n)
    return joined.select(*S.SESSION_COLUMNS, *S.USER_ATTRIBUTES)


def skew_split_action_join(spark: SparkSession, root: str, n: int = 100, hot: int = 1) -> DataFrame:
    """Every action joined to its user's profile, with the hottest user salted."""
    typed = A.typed_actions(_raw(spark, root)).select("action_id", "user_id", "session_id", "action_ts")
    attrs = _users(spark, root).select("user_id", *S.USER_ATTRIBUTES)
    hottest = hot_keys(_raw(spark, root), "user_id", 0.1, hot).select("user_id")
    joined = skew_split_join(typed, attrs, "user_id", hottest, n)
    return joined.select("action_id", "user_id", "session_id", "action_ts", *S.USER_ATTRIBUTES)


def salted_product_click_counts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Clicks and clicking cities per product, grouped in two salted stages."""
    clicks = _raw(spark, root).where(F.col("click_product_id").isNotNull()).select(
        F.col("click_product_id").alias("product_id"), "city_id")
    return salted_count_and_set(clicks, "product_id", "city_id", n, "clicks", "city_ids")


# ---- pages and products --------------------------------------------------

def page_transitions(spark: SparkSession, root: str, flow: Sequence[int] = FN.DEFAULT_FLOW, start_date=START,
                     end_date=END) -> DataFrame:
    """Direct page-to-page moves for each step of a page flow."""
    return FN.page_transitions(spark, session_rows(spark, root, start_date, end_date), flow)


def page_funnel(spark: SparkSession, root: str, flow: Sequence[int] = FN.DEFAULT_FLOW, start_date=START,
                end_date=END) -> DataFrame:
    """One-step conversion rates of a page flow."""
    return FN.page_funnel(spark, session_rows(spark, root, start_date, end_date), flow)


def session_funnel_by_session(spark: SparkSession, root: str, flow: Sequence[int] = FN.DEFAULT_FLOW, start_date=START,
                              end_date=END) -> DataFrame:
    """Conversion of a page flow in sessions that take its steps in order, next to the event counts."""
    return FN.session_funnel(session_rows(spark, root, start_date, end_date), flow)


def area_product_clicks(spark: SparkSession, root: str, start_date=START, end_date=END) -> DataFrame:
    """Product clicks per area with the cities they came from."""
    return P.area_product_clicks(_raw(spark, root), read_table(spark, root, "city_info"), start_date, end_date)


def area_top_products(spark: SparkSession, root: str, k: int = 3, start_date=START, end_date=END) -> DataFrame:
    """The k most clicked known products per area, with level and ownership labels."""
    return P.area_top_products(area_product_clicks(spark, root, start_date, end_date),
                               read_table(spark, root, "product_info"), k)


def area_top_products_daily(spark: SparkSession, root: str, k: int = 3, start_date=START, end_date=END) -> DataFrame:
    """The k most clicked known products per area for every load date on its own."""
    clicks = P.area_product_clicks(_raw(spark, root), read_table(spark, root, "city_info"), start_date, end_date, ("date",))
    return P.area_top_products(clicks, read_table(spark, root, "product_info"), k, ("date",))


def product_status_json(spark: SparkSession, root: str) -> DataFrame:
    """Product status and extra-key flag read from each product's JSON text."""
    return P.product_status_table(read_table(spark, root, "product_info"))


def product_click_conversion(spark: SparkSession, root: str, start_date=START, end_date=END) -> DataFrame:
    """Clicks, orders, payments and conversion rates per product."""
    return C.product_conversion(session_rows(spark, root, start_date, end_date),
                                read_table(spark, root, "product_info"))


def approx_top_keywords(spark: SparkSession, root: str, share: float = 0.03) -> DataFrame:
    """Search keywords holding at least ``share`` of all searches, with their counts."""
    return KW.frequent_keywords(_raw(spark, root), share)


def search_effectiveness(spark: SparkSession, root: str, start_date=START, end_date=END) -> DataFrame:
    """How often each search phrase leads to a product click before the next search."""
    return TR.search_effectiveness(session_rows(spark, root, start_date, end_date))


def traffic_cube(spark: SparkSession, root: str, start_date=START, end_date=END) -> DataFrame:
    """Clicks, orders, payments and distinct users by date, area and category with all subtotals."""
    return TR.traffic_cube(session_rows(spark, root, start_date, end_date), read_table(spark, root, "city_info"))


def daily_figures_restated(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Actions, users and sessions of each day, kept right load by load, next to the figures first published."""
    figures = RS.DailyFigures(spark, store or fresh_dir(spark, "daily-figures"))
    figures.take_in(A.typed_actions(_raw(spark, root)))
    return figures.restated()


def task_params(spark: SparkSession, root: str) -> DataFrame:
    """Every stored task's JSON parameters as typed columns."""
    return T.task_params(read_table(spark, root, "task"))


# ---- customers ------------------------------------------------------------

def products_bought_together(spark: SparkSession, root: str, k: int = 10, start_date=START, end_date=END) -> DataFrame:
    """For each product, the k products most often paid for in the same session."""
    return CU.bought_together(session_rows(spark, root, start_date, end_date), k)


def user_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every paying user scored by how recently, how often and how much they bought."""
    return CU.value_scores(CU.payments(A.typed_actions(_raw(spark, root))))


def ad_payment_attribution(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Clicks of each ad and the payments that followed a click on it."""
    clicks = AD.parse_clicks(read_table(spark, root, "ad_click_log"))
    return CU.payment_attribution(clicks, CU.payments(A.typed_actions(_raw(spark, root))), days)


def cookie_visits(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each cookie in the visit log, split by inactivity."""
    return CU.cookie_visits(read_table(spark, root, "visit_log"), gap_minutes)


def user_retention_cohorts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """How many new users of each date came back on each later day.

    ``table`` names the action table in the catalog; without it the stored table is entered there first.
    """
    return CU.retention_cohorts(A.typed_actions(spark.table(table or catalogued_table(spark, root, "user_visit_action"))))


# ---- ad clicks ------------------------------------------------------------

def _clicks(spark, root, batch_seconds=5):
    return AD.with_batches(AD.parse_clicks(read_table(spark, root, "ad_click_log")), batch_seconds)


def _kept(spark, table: str, rows: DataFrame, sink: TableSink | None) -> DataFrame:
    """Write the rows as the new contents of a table, by default in a new folder, and read them back."""
    sink = sink or TableSink(spark, fresh_dir(spark, table))
    sink.overwrite(table, rows)
    return sink.read(table)


def ad_parse(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typed ad clicks from well-formed click messages; other messages are written apart."""
    outputs = {"clicks": lambda messages: AD.parse_clicks(messages).drop("msg_ts"), "rejects": AD.rejected_clicks}
    return write_outputs(read_stream_table(spark, root, "ad_click_log"), outputs, store)["clicks"].rows()


def ad_blacklist_filter(spark: SparkSession, root: str, threshold: int = 100, batch_seconds: int = 5) -> DataFrame:
    """The ad clicks the self-updating blacklist lets through."""
    return AD.kept_clicks(_clicks(spark, root, batch_seconds), threshold).select(*AD.PARSED_COLUMNS)


def ad_dynamic_blacklist(spark: SparkSession, root: str, threshold: int = 100, batch_seconds: int = 5, sink: TableSink | None = None) -> DataFrame:
    """Users banned for clicking one ad too often in a day, with the batch that banned them."""
    return _kept(spark, "ad_blacklist", AD.blacklist(_clicks(spark, root, batch_seconds), threshold), sink)


def ad_user_daily_counts(spark: SparkSession, root: str, threshold: int = 100, batch_seconds: int = 5, sink: TableSink | None = None) -> DataFrame:
    """Running clicks per day, user and ad over the kept clicks."""
    return _kept(spark, "ad_user_click_count", AD.user_daily_counts(AD.kept_clicks(_clicks(spark, root, batch_seconds), threshold)), sink)


def ad_running_stats(spark: SparkSession, root: str, threshold: int = 100, batch_seconds: int = 5, sink: TableSink | None = None) -> DataFrame:
    """Running clicks per day, province, city and ad over the kept clicks."""
    return _kept(spark, "ad_stat", AD.running_stats(AD.kept_clicks(_clicks(spark, root, batch_seconds), threshold)), sink)


def ad_province_top(spark: SparkSession, root: str, threshold: int = 100, batch_seconds: int = 5,
                    k: int = 3, sink: TableSink | None = None) -> DataFrame:
    """The k most clicked ads per day and province."""
    return _kept(spark, "ad_province_top3", AD.province_top(AD.running_stats(AD.kept_clicks(_clicks(spark, root, batch_seconds), threshold)), k), sink)


def ad_click_trend(spark: SparkSession, root: str, as_of=None, sink: TableSink | None = None) -> DataFrame:
    """Clicks per ad and whole minute over all parsed clicks."""
    return _kept(spark, "ad_click_trend", AD.click_trend(AD.parse_clicks(read_table(spark, root, "ad_click_log")), as_of), sink)


def province_prefix_lookup(spark: SparkSession, root: str, entries=AD.PROVINCE_PREFIXES) -> DataFrame:
    """Canonical name and code of each clicked province by an ordered prefix list."""
    return AD.province_lookup(AD.parse_clicks(read_table(spark, root, "ad_click_log")), entries)


def ad_realtime_stats(spark: SparkSession, root: str, threshold: int = 100, batch_seconds: int = 5,
                      store: str | None = None, delay_seconds: int | None = None) -> DataFrame:
    """Run the live ad job over the click topic (all available input) and return its running totals."""
    store = store or fresh_dir(spark, "ad-store")
    job = AD.AdClickJob(spark, store, threshold, batch_seconds, delay_seconds=delay_seconds)
    job.run(read_stream_table(spark, root, "ad_click_log"), f"{store}/_checkpoint")
    return job.running_stats()


def ad_realtime_stats_watermarked(spark: SparkSession, root: str, threshold: int = 100, batch_seconds: int = 5,
                                  delay_seconds: int = 3600, store: str | None = None) -> DataFrame:
    """The live ad job with late clicks set aside, so that what it has to remember stays bounded."""
    return ad_realtime_stats(spark, root, threshold, batch_seconds, store, delay_seconds)


# ---- logs and message streams ---------------------------------------------
# Each job reads its topic as a stream and writes its tables under ``store``;
# running it again with the same one goes on where it stopped.

def _topic(spark, root, name):
    return read_table(spark, root, name)


def _visit_job(spark, root, cookie_index, store):
    store = store or fresh_dir(spark, "visits")
    job = LG.VisitLogJob(spark, store, cookie_index)
    job.run(read_stream_table(spark, root, "visit_log"), f"{store}/_checkpoint")
    return job


def visit_log_stream(spark: SparkSession, root: str, cookie_index: int = 4, store: str | None = None) -> DataFrame:
    """Archive day, time, IP and cookie of each well-formed visit-log line; rejects and counts per minute go beside it."""
    return _visit_job(spark, root, cookie_index, store).archive.rows()


def stream_pv_uv(spark: SparkSession, root: str, cookie_index: int = 4, store: str | None = None) -> DataFrame:
    """Page views and exact distinct IPs and cookies per minute of the visit log."""
    return _visit_job(spark, root, cookie_index, store).counts()


def approx_daily_uv(spark: SparkSession, root: str) -> DataFrame:
    """Exact page views and estimated distinct IPs and cookies per day."""
    return LG.approx_daily_uv(LG.parse_visits(_topic(spark, root, "visit_log")))


def user_click_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Reported clicks per user and minute from the user-event stream; unusable records are written apart."""
    store = store or fresh_dir(spark, "user-clicks")
    events = read_stream_table(spark, root, "user_events")
    write_outputs(events, {"rejects": LG.rejected_user_events}, f"{store}/records")
    return write_aggregate(LG.user_clicks_per_minute(events), f"{store}/clicks").latest("window_start", "uid")


def user_click_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each user's running total of reported clicks."""
    return write_aggregate(LG.user_click_totals(read_stream_table(spark, root, "user_events"))).latest("uid")


def stream_os_counts(spark: SparkSession, root: str) -> DataFrame:
    """User events per operating system and minute."""
    return write_aggregate(LG.os_counts_per_minute(read_stream_table(spark, root, "user_events"))).latest("window_start", "os_type")


def access_log_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fields of the access-log lines that match the fifteen-field layout; dropped lines are counted per batch."""
    return LG.archive_access_log(read_stream_table(spark, root, "access_log"), store or fresh_dir(spark, "access-log"))[0]


def access_log_resume(spark: SparkSession, root: str, max_records: int = 1000, store: str | None = None) -> DataFrame:
    """Parse the access log in batches of at most ``max_records`` records and return every written row."""
    store = store or fresh_dir(spark, "access-resume")
    return LG.archive_in_capped_batches(read_stream_table(spark, root, "access_log"), store, max_records)


def item_log_stream(spark: SparkSession, root: str, host: str = LG.DEFAULT_ITEM_HOST, store: str | None = None) -> DataFrame:
    """Item views classified by kind, with the item id; rejected lines are written apart."""
    outputs = {"items": lambda lines: LG.classify_items(lines, host), "rejects": LG.rejected_items}
    return write_outputs(read_stream_table(spark, root, "item_log"), outputs, store)["items"].rows()


def web_message_fan_out(spark: SparkSession, root: str, store: str | None = None, servers: str | None = None) -> DataFrame | None:
    """One keyed record per non-null field of each web message, published to the message's topic."""
    records = LG.fan_out_messages(read_stream_table(spark, root, "web_messages"))
    return LG.publish(records, store or fresh_dir(spark, "web-topics"), servers)


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words per five-second window of arrival time."""
    return write_aggregate(LG.words_per_window(read_stream_table(spark, root, "word_feed"), 5)).latest("window_start", "word")


def stream_sliding_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words per twenty-second window starting every ten seconds."""
    words = LG.words_per_sliding_window(read_stream_table(spark, root, "word_feed"), 20, 10)
    return write_aggregate(words).latest("window_start", "word")


def word_ingest_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The first two words of each word-feed line as a name and a count text; shorter lines are written apart."""
    outputs = {"words": LG.ingest_words, "rejects": LG.rejected_ingest}
    return write_outputs(read_stream_table(spark, root, "word_feed"), outputs, store)["words"].rows()


def topic_square_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Squares of the integer messages of the word feed, published to a topic; other messages are written apart."""
    store = store or fresh_dir(spark, "squares")
    feed = read_stream_table(spark, root, "word_feed")
    write_outputs(feed, {"rejects": LG.rejected_integers}, f"{store}/records")
    squares = LG.square_integers(feed).select("msg_offset", "squared", F.lit("squares").alias("topic"), F.lit(None).cast("string").alias("key"),
                                              F.col("squared").alias("value"))
    return LG.publish(squares, f"{store}/published").select("msg_offset", "squared")


def log_topics_archive(spark: SparkSession, root: str, store: str | None = None, servers: str | None = None) -> DataFrame:
    """Every record of the six log topics in one raw archive by topic and arrival date."""
    topics = {name: read_stream_table(spark, root, name, servers=servers) for name in LG.LOG_TOPICS}
    return LG.archive_topics(topics, store or fresh_dir(spark, "log-archive"))


def log_intake_report(spark: SparkSession, root: str, store: str | None = None, servers: str | None = None) -> DataFrame:
    """Records that came in per log topic and arrival date, and how many of them the topic's job can't read."""
    topics = {name: read_stream_table(spark, root, name, servers=servers) for name in LG.LOG_TOPICS}
    return IN.intake_report(IN.count_intake(topics, store or fresh_dir(spark, "log-intake")))


# ---- text corpus -----------------------------------------------------------

def _docs(spark, root):
    return read_table(spark, root, "documents")


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word of the document corpus."""
    return TX.word_counts(_docs(spark, root))


def line_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct line of the corpus."""
    return TX.line_frequency(_docs(spark, root))


def char_count(spark: SparkSession, root: str) -> DataFrame:
    """Total lines and characters of the corpus."""
    return TX.char_count(_docs(spark, root))


def text_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Each document split into lower-case words two ways."""
    return TX.tokenize(_docs(spark, root))


def text_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of every word of every document."""
    return TX.tfidf(_docs(spark, root))


# ---- models ----------------------------------------------------------------
# What a model reports about itself (accuracy, error, cost, the tree) is appended
# to the table model_metrics of ``sink``, by default in a new folder.

def _reported(spark, name: str, report: ML.ModelReport, sink: TableSink | None) -> DataFrame:
    sink = sink or TableSink(spark, fresh_dir(spark, name))
    rows = [(name, metric, str(value)) for metric, value in report.metrics.items()]
    sink.append("model_metrics", spark.createDataFrame(rows, "model string, metric string, value string"))
    return report.predictions


def naive_bayes_text(spark: SparkSession, root: str, seed: int = 42, sink: TableSink | None = None) -> DataFrame:
    """Held-out language predictions of a naive Bayes text classifier."""
    return _reported(spark, "naive_bayes_text", ML.naive_bayes_text(_docs(spark, root), seed), sink)


def word2vec_synonyms(spark: SparkSession, root: str, word: str = "the", k: int = 5) -> DataFrame:
    """Nearest words to a query word by learned word vectors."""
    return ML.word2vec_synonyms(_docs(spark, root), word, k)


def pca_components(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The first principal components of the embedding vectors."""
    return ML.pca_components(read_table(spark, root, "embeddings"), k)


def kmeans_clusters(spark: SparkSession, root: str, k: int = 2, seed: int = 42, sink: TableSink | None = None) -> DataFrame:
    """Each embedding's k-means cluster, centre and squared distance."""
    return _reported(spark, "kmeans_clusters", ML.kmeans_clusters(read_table(spark, root, "embeddings"), k, 20, seed), sink)


def vector_index(spark: SparkSession, root: str, max_categories: int = 4) -> DataFrame:
    """Distinct values per vector position and whether it is categorical."""
    return ML.vector_feature_cardinality(read_table(spark, root, "embeddings"), max_categories)


def tree_regression(spark: SparkSession, root: str, seed: int = 42, sink: TableSink | None = None) -> DataFrame:
    """Held-out predictions of a regression tree on the embeddings."""
    return _reported(spark, "tree_regression", ML.tree_regression(read_table(spark, root, "embeddings"), seed), sink)


def logistic_multiclass(spark: SparkSession, root: str, seed: int = 11, sink: TableSink | None = None) -> DataFrame:
    """Held-out predictions of a ten-class logistic regression on the embeddings."""
    return _reported(spark, "logistic_multiclass", ML.logistic_multiclass(read_table(spark, root, "embeddings"), seed), sink)


def logistic_binary_quality(spark: SparkSession, root: str, seed: int = 11, sink: TableSink | None = None) -> DataFrame:
    """Quality scores of a binary logistic regression on word weights."""
    return _reported(spark, "logistic_binary_quality", ML.logistic_binary_quality(_docs(spark, root), read_table(spark, root, "labels"), seed), sink)


def product_recommendations(spark: SparkSession, root: str, k: int = 10, seed: int = 42, start_date=START, end_date=END,
                            sink: TableSink | None = None) -> DataFrame:
    """For every user, the k products that suit them best of those they have not touched."""
    rows = session_rows(spark, root, start_date, end_date)
    return _reported(spark, "product_recommendations", RC.product_recommendations(rows, k, seed), sink)


def model_save_and_score(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Predictions of a saved and reloaded classifier for every embedding."""
    return ML.save_and_score(read_table(spark, root, "embeddings"), path or fresh_dir(spark, "model"))


# ---- population ------------------------------------------------------------

def population_yearly_summary(spark: SparkSession, root: str, increments=None, sink: TableSink | None = None):
    """Yearly increments plus the history's mean row labelled 2014."""
    history = POP.history_from_orders(read_table(spark, root, "orders"))
    out = POP.yearly_summary(history, POP.increments(spark, increments))
    if sink is not None:
        sink.overwrite("population_history", history)
        sink.overwrite("population_summary", out)
    return out


def population_projection(spark: SparkSession, root: str, increments=None, sink: TableSink | None = None):
    """Each future year's measures as the history mean plus its increment."""
    history = POP.history_from_orders(read_table(spark, root, "orders"))
    out = POP.projection(history, POP.increments(spark, increments))
    if sink is not None:
        sink.overwrite("population_projection", out)
    return out


# ---- stored tasks ----------------------------------------------------------

def _sink(spark, sink, purpose):
    return task_runs, (sink if sink is not None else TableSink(spark, fresh_dir(spark, purpose)))


def session_analysis_task(spark: SparkSession, root: str, task_id: int = 2, sink: TableSink | None = None,
                          n: int = 100, seed: int = 0) -> DataFrame:
    """Session analysis of one stored task; results appended with the task id."""
    runs, sink = _sink(spark, sink, "session-task")
    return runs.session_analysis(spark, root, task_id, sink, n, seed)


def page_convert_task(spark: SparkSession, root: str, task_id: int = 5, sink: TableSink | None = None) -> DataFrame:
    """Page-flow conversion of one stored task; rates appended with the task id."""
    runs, sink = _sink(spark, sink, "page-task")
    return runs.page_convert(spark, root, task_id, sink)


def area_top_products_task(spark: SparkSession, root: str, task_id: int = 8,
                           sink: TableSink | None = None) -> DataFrame:
    """Regional top products of one stored task; rows appended with the task id."""
    runs, sink = _sink(spark, sink, "area-task")
    return runs.area_top_products(spark, root, task_id, sink)
