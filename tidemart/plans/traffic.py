"""Clickstream jobs: the log split and the traffic summaries and reports.

Every job starts from the landed app log: records are de-duplicated by offset,
parsed once, and (where the new-visitor flag matters) repaired per device.

"First seen today" counts (``uv_ct`` and kin) are computed as aggregations:
the first record per (device, day) is a ``min`` over a struct ordered by
(device time, offset). Summaries then group those first records by window,
so no per-device window or sort is needed and hot devices are reduced
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.times import DAY_MS, day_number, ms_date, window_labels, window_start_ms
from tidemart.functions.values import is_blank
from tidemart.operators.logs import of_kind, page_rows, parse_records, split_records
from tidemart.operators.expiry import repair_new_visitor_with_expiry
from tidemart.operators.scans import running_max_before, window_end_ms
from tidemart.operators.sketches import daily_sketches, distinct_in
from tidemart.plans.app_records import records_of, repaired_records_of
from tidemart.session import use_warehouse_clock
from tidemart.sources.stores import stored
from tidemart.sources.tables import read_app_log

SUMMARY_WINDOW_MS = 10_000
RETURN_AFTER_DAYS = 8
FUNNEL_STEPS = ("home", "good_detail", "cart", "trade", "payment", "payment_done")


# --- summaries over pages -------------------------------------------------------------------

def traffic_overview(pages: DataFrame, size_ms: int = SUMMARY_WINDOW_MS) -> DataFrame:
    """Windowed traffic by version, channel, area and new-visitor flag.

    ``pv_ct``, ``sv_ct`` and ``dur_sum`` sum over all pages; ``uv_ct`` counts
    each device's first page of the day under that page's window and groups.
    Both sides are unioned and summed in one aggregation (null group values
    group together, as they should).
    """
    pages = pages.filter(F.col("ts").isNotNull())
    c = F.col("common")
    dims = [c["vc"].alias("vc"), c["ch"].alias("ch"), c["ar"].alias("ar"), c["is_new"].alias("is_new")]
    all_pages = pages.select(
        window_start_ms(F.col("ts"), size_ms).alias("w"), *dims,
        F.lit(0).cast("bigint").alias("uv"), F.lit(1).cast("bigint").alias("pv"),
        F.col("is_session_start").cast("bigint").alias("sv"), F.col("during_ms").alias("dur"))
    firsts = (pages.filter(F.col("mid").isNotNull())
              .groupBy("mid", day_number(F.col("ts")).alias("day"))
              .agg(F.min(F.struct("ts", "seq", *dims)).alias("f")))
    first_rows = firsts.select(
        window_start_ms(F.col("f.ts"), size_ms).alias("w"), "f.vc", "f.ch", "f.ar", "f.is_new",
        F.lit(1).cast("bigint").alias("uv"), F.lit(0).cast("bigint").alias("pv"),
        F.lit(0).cast("bigint").alias("sv"), F.lit(0).cast("bigint").alias("dur"))
    agg = (all_pages.unionByName(first_rows)
           .groupBy("w", "vc", "ch", "ar", "is_new")
           .agg(F.sum("uv").alias("uv_ct"), F.sum("sv").alias("sv_ct"), F.sum("pv").alias("pv_ct"),
                F.sum("dur").alias("dur_sum")))
    return agg.select(*window_labels(F.col("w"), size_ms), "vc", "ch", "ar", "is_new",
                      "uv_ct", "sv_ct", "pv_ct", "dur_sum")


def home_detail_uv(pages: DataFrame, size_ms: int = SUMMARY_WINDOW_MS) -> DataFrame:
    """Per window, devices on their first home / first product-detail page of the day."""
    p = pages.filter(F.col("ts").isNotNull() & F.col("mid").isNotNull()
                     & F.col("page_id").isin("home", "good_detail"))
    firsts = (p.groupBy("mid", "page_id", day_number(F.col("ts")).alias("day"))
              .agg(F.min("ts").alias("ts")))
    agg = (firsts.groupBy(window_start_ms(F.col("ts"), size_ms).alias("w"))
           .agg(F.count_if(F.col("page_id") == "home").alias("home_uv_ct"),
                F.count_if(F.col("page_id") == "good_detail").alias("good_detail_uv_ct")))
    return agg.select(*window_labels(F.col("w"), size_ms), "home_uv_ct", "good_detail_uv_ct")


def is_login() -> Column:
    """Whether a page is a login: of a signed-in user, coming from the login page or opening a session."""
    return ~is_blank(F.col("common")["uid"]) & ((F.col("last_page_id") == "login") | is_blank(F.col("last_page_id")))


def login_pages(pages: DataFrame) -> DataFrame:
    """The logins among the pages that have a time."""
    return pages.filter(F.col("ts").isNotNull() & is_login()).withColumn("uid", F.col("common")["uid"])


def user_login(pages: DataFrame, size_ms: int = SUMMARY_WINDOW_MS,
               return_after_days: int = RETURN_AFTER_DAYS) -> DataFrame:
    """Per window, users' first login of the day and those back after a long absence.

    The per-user window runs over one row per (user, login day), so its size
    is bounded by the number of days, not by the user's activity.
    """
    daily = (login_pages(pages).groupBy("uid", day_number(F.col("ts")).alias("day"))
             .agg(F.min("ts").alias("ts")))
    prev = F.lag("day").over(Window.partitionBy("uid").orderBy("day"))
    daily = daily.withColumn("back", (F.col("day") - prev >= return_after_days).cast("int"))
    agg = (daily.groupBy(window_start_ms(F.col("ts"), size_ms).alias("w"))
           .agg(F.coalesce(F.sum("back"), F.lit(0)).cast("bigint").alias("back_ct"),
                F.count("*").alias("uu_ct")))
    return agg.select(*window_labels(F.col("w"), size_ms), "back_ct", "uu_ct")


# --- jobs -----------------------------------------------------------------------------------

def dwd_traffic_split(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine, repair and split the log into dirty, err, start, page, display and action rows."""
    return split_records(repaired_records_of(spark, folder))


def dws_traffic_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-second traffic summary by version, channel, area and new-visitor flag."""
    return traffic_overview(page_rows(repaired_records_of(spark, folder)))


def dws_home_detail_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-second counts of first home and first product-detail visits of the day."""
    return home_detail_uv(page_rows(records_of(spark, folder)))


def dws_user_login(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-second counts of first logins of the day and of returning users."""
    return user_login(page_rows(records_of(spark, folder)))


def traffic_daily_channel_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Daily visitors and page views per channel of each device's first page of the day."""
    overview = dws_traffic_overview(spark, folder)
    return (overview.groupBy("cur_date", "ch")
            .agg(F.sum("uv_ct").alias("uv_ct"), F.sum("pv_ct").alias("pv_ct")))


def page_path_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of moves from one page to the next; session entries come from null."""
    pages = page_rows(records_of(spark, folder)).filter(F.col("ts").isNotNull())
    from_page = F.when(F.col("is_session_start"), F.lit(None).cast("string")).otherwise(F.col("last_page_id"))
    return (pages.groupBy(ms_date(F.col("ts")).alias("cur_date"), from_page.alias("from_page"), "page_id")
            .agg(F.count("*").alias("views")))


def device_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day: views, sessions, time spent, first page, first and last time."""
    pages = page_rows(records_of(spark, folder)).filter(F.col("ts").isNotNull() & F.col("mid").isNotNull())
    return (pages.groupBy("mid", ms_date(F.col("ts")).alias("cur_date"))
            .agg(F.count("*").alias("pv_ct"), F.sum(F.col("is_session_start").cast("bigint")).alias("sv_ct"),
                 F.sum("during_ms").alias("dur_sum"),
                 F.min_by("page_id", F.struct("ts", "seq")).alias("first_page_id"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def _distinct_mids(flag=None):
    return F.count_distinct(F.col("mid")) if flag is None else F.count_distinct(F.when(flag, F.col("mid")))


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of first visit and days since: how many of the day's new devices came back."""
    pages = page_rows(records_of(spark, folder)).filter(F.col("ts").isNotNull() & F.col("mid").isNotNull())
    visits = pages.select("mid", day_number(F.col("ts")).alias("day")).distinct()
    since = visits.withColumn("cohort", F.min("day").over(Window.partitionBy("mid")))
    counts = since.groupBy("cohort", (F.col("day") - F.col("cohort")).cast("int").alias("days_after")).agg(
        F.count("*").alias("devices"))
    # Every device visits on its first day, so that day's count is the cohort's size.
    size = F.max(F.when(F.col("days_after") == 0, F.col("devices"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_devices", size).select(
        ms_date(F.col("cohort") * DAY_MS).alias("cohort_date"), "days_after", "cohort_devices", "devices",
        (F.col("devices") / F.col("cohort_devices")).alias("retention"))


def error_log_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily error counts and affected devices per error code."""
    errs = records_of(spark, folder).filter(F.col("is_object") & F.col("err").isNotNull())
    return (errs.groupBy(ms_date(F.col("ts")).alias("cur_date"), F.col("err")["error_code"].alias("error_code"))
            .agg(F.count("*").alias("errors"), _distinct_mids().alias("devices")))


def app_start_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily app starts, starting devices and total loading time by channel and version."""
    starts = of_kind(records_of(spark, folder), "start").filter(F.col("ts").isNotNull())
    loading = F.coalesce(F.col("start")["loading_time"].try_cast("bigint"), F.lit(0).cast("bigint"))
    return (starts.groupBy(ms_date(F.col("ts")).alias("cur_date"), F.col("common")["ch"].alias("ch"),
                           F.col("common")["vc"].alias("vc"))
            .agg(F.count("*").alias("starts"), _distinct_mids().alias("devices"),
                 F.sum(loading).alias("loading_ms_sum")))


def display_impressions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily impressions of each displayed item by display type and item type."""
    pages = of_kind(records_of(spark, folder), "page").filter(F.col("ts").isNotNull())
    shown = pages.select("ts", "mid", F.explode("displays").alias("d"))
    return (shown.groupBy(ms_date(F.col("ts")).alias("cur_date"), F.col("d")["item"].alias("item"),
                          F.col("d")["display_type"].alias("display_type"),
                          F.col("d")["item_type"].alias("item_type"))
            .agg(F.count("*").alias("impressions"), _distinct_mids().alias("devices")))


def action_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of user actions by action type, dated by the action's own time."""
    pages = of_kind(records_of(spark, folder), "page")
    acts = pages.select("mid", F.explode("actions").alias("a"))
    action_ts = F.col("a")["ts"].try_cast("bigint")
    return (acts.groupBy(ms_date(action_ts).alias("cur_date"), F.col("a")["action_id"].alias("action_id"))
            .agg(F.count("*").alias("actions"), _distinct_mids().alias("devices")))


def new_visitor_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily devices, devices sending the new flag, and devices still new after the repair."""
    recs = repaired_records_of(spark, folder).filter(F.col("is_object") & F.col("mid").isNotNull()
                                           & F.col("ts").isNotNull())
    per_device = (recs.groupBy(ms_date(F.col("ts")).alias("cur_date"), "mid")
                  .agg(F.max((F.col("sent_is_new") == "1").cast("int")).alias("sent"),
                       F.max((F.col("common")["is_new"] == "1").cast("int")).alias("repaired")))
    return (per_device.groupBy("cur_date")
            .agg(F.count("*").alias("devices"),
                 F.coalesce(F.sum("sent"), F.lit(0)).cast("bigint").alias("sent_new"),
                 F.coalesce(F.sum("repaired"), F.lit(0)).cast("bigint").alias("repaired_new")))


def order_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily devices reaching each step of the purchase path (steps counted independently)."""
    pages = page_rows(records_of(spark, folder)).filter(F.col("ts").isNotNull() & F.col("mid").isNotNull())
    per_device = (pages.groupBy(ms_date(F.col("ts")).alias("cur_date"), "mid")
                  .agg(*[F.max((F.col("page_id") == step).cast("int")).alias(step) for step in FUNNEL_STEPS]))
    return (per_device.groupBy("cur_date")
            .agg(*[F.coalesce(F.sum(step), F.lit(0)).cast("bigint").alias(step) for step in FUNNEL_STEPS]))


def dirty_log_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly landed records, tombstones and unparseable records."""
    use_warehouse_clock(spark)
    landed = read_app_log(spark, folder).dropDuplicates(["seq"])
    parsed = parse_records(landed)
    return (parsed.groupBy(F.date_trunc("hour", F.col("record_time")).alias("hour_start"))
            .agg(F.count("*").alias("records"),
                 F.count_if(F.col("value").isNull()).alias("tombstones"),
                 F.count_if(F.col("value").isNotNull() & ~F.col("is_object")).alias("dirty")))


def daily_device_uv_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily distinct devices with page views (HyperLogLog++, ~1% error)."""
    pages = page_rows(records_of(spark, folder)).filter(F.col("ts").isNotNull() & F.col("mid").isNotNull())
    return (pages.groupBy(ms_date(F.col("ts")).alias("cur_date"))
            .agg(F.approx_count_distinct("mid", 0.01).cast("double").alias("devices_estimate")))


def rolling_active_devices(spark: SparkSession, folder: str, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Approximate devices with a page view in the week and the month that end with each day.

    The log is read once, into one stored sketch per day; all ranges are answered from these.
    """
    pages = page_rows(records_of(spark, folder)).filter(F.col("ts").isNotNull() & F.col("mid").isNotNull())
    sketches = stored(daily_sketches(pages.select(day_number(F.col("ts")).alias("day"), "mid"), "day", "mid"), "daily-device-sketches")
    ranges = sketches.select(F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, spans))).alias("days")).withColumn(
        "first_day", F.col("last_day") - F.col("days") + 1)
    return distinct_in(sketches, ranges, "day").select(
        ms_date(F.col("last_day") * DAY_MS).alias("cur_date"), "days", F.col("estimate").alias("devices_estimate"))


def late_row_flags(spark: SparkSession, folder: str, size_ms: int = SUMMARY_WINDOW_MS) -> DataFrame:
    """Pages a zero-delay watermark would drop: the window closed before they arrived.

    The watermark before a page is the largest device time among pages that
    arrived earlier (record time, offset) — a global running maximum computed
    with a range-partitioned scan.
    """
    pages = page_rows(records_of(spark, folder)).filter(F.col("ts").isNotNull()).select("seq", "record_time", "ts")
    pages = stored(pages, "page-times")  # the scan reads them three times, and the log is parsed once
    marked = running_max_before(pages, "ts", ["record_time", "seq"], "watermark")
    end = window_end_ms(F.col("ts"), size_ms)
    return marked.select("seq", "ts", end.alias("window_end"), "watermark",
                         (F.col("watermark").isNotNull() & (end <= F.col("watermark"))).alias("late"))


def repair_new_visitor_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """The new-visitor repair with a ten-second expiry of the stored first-visit date."""
    recs = records_of(spark, folder).filter(F.col("is_object") & F.col("mid").isNotNull() & F.col("ts").isNotNull())
    return repair_new_visitor_with_expiry(
        recs.select("seq", "mid", "ts", F.col("common")["is_new"].alias("is_new")))
