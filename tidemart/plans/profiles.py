"""User profile jobs: the behaviour log, cleaned profiles, preferences and tags.

Where a profile rule is a matter of choice, the job's docstring states the one used here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.values import integer, is_blank
from tidemart.operators.dims import dim_columns
from tidemart.operators.logs import of_kind, page_rows
from tidemart.operators.text import segment_dictionary_words, tokens_column
from tidemart.plans.app_records import records_of
from tidemart.plans.search import is_search
from tidemart.plans.trade_facts import comments, dimensions_of, order_lines, trade_changes_of
from tidemart.plans.trade_reports import zodiac_sign
from tidemart.plans.trade_summaries import sku_dimension
from tidemart.session import job_folder, use_warehouse_clock
from tidemart.sources.tables import (read_app_log, read_category_weights, read_device_readings, read_profile_forms,
                                     read_word_files)

# Seven named times of day as [start hour, end hour) in UTC.
TIME_SLOTS = [("late_night", 0, 5), ("early_morning", 5, 8), ("morning", 8, 11), ("noon", 11, 13),
              ("afternoon", 13, 17), ("evening", 17, 20), ("night", 20, 24)]
OLDEST_AGE = 100
# Plausible body measures; heights of up to three are metres.
HEIGHT_CM, HEIGHT_M, WEIGHT_KG = (50, 250), (0.5, 2.5), (20, 300)
# Age bands by their first year of age, and the columns of the weight table that speak for them.
AGE_BANDS = [("18-24", 18, "age_18_24"), ("25-29", 25, "age_25_29"), ("30-34", 30, "age_30_34"),
             ("35-39", 35, "age_35_39"), ("40-49", 40, "age_40_49"), ("50+", 50, "age_50_up")]
USER_KINDS = [("female", "F"), ("male", "M"), ("family", None)]
ACTIONS = {"favor_add": "favorite", "cart_add": "cart"}
BEHAVIOR_ROW = ("struct<event_type:string,event_id:string,user_id:string,ts:bigint,item_id:string,"
                "search_keywords:array<string>,device_type:string>")


def time_slot(hour: Column) -> Column:
    expr = None
    for name, lo, hi in TIME_SLOTS:
        cond = (hour >= lo) & (hour < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def user_time_slot_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per signed-in user and named time of day: page views and their share of the user's views.

    Views are aggregated per (user, slot) first, so the per-user share is a
    window over at most seven rows per user.
    """
    use_warehouse_clock(spark)
    pages = page_rows(records_of(spark, folder)).filter(F.col("ts").isNotNull())
    uid = F.col("common")["uid"]
    pages = pages.filter(~is_blank(uid)).select(uid.alias("user_id"), "ts")
    hour = F.hour(F.timestamp_millis(F.col("ts")))
    per_slot = pages.groupBy("user_id", time_slot(hour).alias("slot")).agg(F.count("*").alias("pages"))
    total = F.sum("pages").over(Window.partitionBy("user_id"))
    return per_slot.withColumn("share", F.col("pages").cast("double") / total.cast("double"))


# --- the behaviour log ----------------------------------------------------------------------

def app_behavior(records: DataFrame, words: Column) -> DataFrame:
    """What signed-in users do in the app: product views, searches, favourites and cart additions.

    ``words`` gives a search page's words. One pass: each page gives its own rows and those of its actions.
    """
    c, p, no_words = F.col("common"), F.col("page"), F.lit(None).cast("array<string>")

    def row(kind: Column, event_id: Column, ts: Column, item: Column, item_type: Column, found: Column) -> Column:
        return F.struct(kind.alias("event_type"), event_id.alias("event_id"), c["uid"].alias("user_id"), ts.alias("ts"),
                        F.when(item_type == "sku_id", item).alias("item_id"), found.alias("search_keywords"),
                        F.substring_index(c["os"], " ", 1).alias("device_type")).cast(BEHAVIOR_ROW)

    seq = F.col("seq").cast("string")
    view = F.when(p["page_id"] == "good_detail", row(F.lit("browse"), seq, F.col("ts"), p["item"], p["item_type"], no_words))
    search = F.when(is_search(), row(F.lit("search"), seq, F.col("ts"), p["item"], p["item_type"], F.col("words")))
    kinds = F.create_map(*[F.lit(x) for pair in ACTIONS.items() for x in pair])
    actions = F.transform(
        F.coalesce("actions", F.array().cast("array<map<string,string>>")),
        lambda a, i: F.when(a["action_id"].isin(*ACTIONS), row(
            kinds[a["action_id"]], F.concat_ws("-", seq, i), integer(a["ts"]), a["item"], a["item_type"], no_words)))
    pages = of_kind(records, "page").filter(~is_blank(c["uid"])).withColumn("words", words)
    return pages.select(F.inline(F.filter(F.concat(F.array(view, search), actions), lambda r: r.isNotNull())))


def dwd_user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """What users do in the app and the shop as one log, with category, brand, search words and device."""
    trade, dims = trade_changes_of(spark, folder), dimensions_of(spark, folder)
    dictionary = segment_dictionary_words(read_word_files(spark, folder))
    words = tokens_column(spark, F.when(is_search(), F.col("page")["item"]), dictionary)
    in_app = app_behavior(records_of(spark, folder), words)
    orders = order_lines(trade).filter(~is_blank(F.col("user_id"))).select(
        F.lit("order").alias("event_type"), F.col("id").alias("event_id"), "user_id", "ts_ms", F.col("sku_id").alias("item_id"),
        F.lit(None).cast("array<string>").alias("search_keywords"), F.lit(None).cast("string").alias("device_type"))
    skus = sku_dimension(dims).select(F.col("sku_id").alias("item_id"), F.col("category1_id").alias("category_id"),
                                      F.col("trademark_id").alias("brand_id"))
    return in_app.union(orders).join(skus, "item_id", "left").select(
        "event_type", "event_id", "user_id", "ts", "item_id", "category_id", "brand_id", "search_keywords", "device_type")


def _stored_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """The behaviour log written once to the shared job folder, for jobs that read it several times."""
    path = job_folder(spark, "user-behavior")
    dwd_user_behavior(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


# --- profiles -------------------------------------------------------------------------------

def plausible_height(height: Column) -> Column:
    """Height in centimetres, also from metres; null if no person is that tall."""
    return F.when(height.between(*HEIGHT_CM), height).when(
        height.between(*HEIGHT_M), height * 100).cast("decimal(6,2)")


def plausible_weight(weight: Column) -> Column:
    return F.when(weight.between(*WEIGHT_KG), weight)


def clean_profiles(forms: DataFrame, registered: DataFrame, today: Column) -> DataFrame:
    """One row per user that is registered or filled in a form; see ``user_profile_clean``."""
    fields = ["birth_year", "gender", "height", "weight", "birthday"]
    last = forms.groupBy("user_id").agg(F.max_by(F.struct(*fields), "seq").alias("f")).select("user_id", "f.*")
    both = registered.join(last, "user_id", "full")

    def real(day: Column) -> Column:
        return F.when((day <= today) & (F.year(today) - F.year(day) <= OLDEST_AGE), day)

    stated = F.when((F.year(today) - F.col("birth_year")).between(0, OLDEST_AGE), F.col("birth_year"))
    birthday = F.coalesce(real(F.col("birthday")), real(F.expr("try_to_date(registered_birthday, 'yyyy-MM-dd')")))
    gender = F.when(F.col("gender").isin("F", "M"), F.col("gender")).when(
        F.col("registered_gender").isin("F", "M"), F.col("registered_gender"))
    return both.select("user_id", F.coalesce(stated, F.year(birthday)).alias("birth_year"), gender.alias("gender"),
                       plausible_height(F.col("height")).alias("height"), plausible_weight(F.col("weight")).alias("weight"),
                       birthday.alias("birthday"))


def _last_day(spark: SparkSession, folder: str) -> Column:
    """The day on which the app log ends: ages are those of that day, so a run can be repeated."""
    last = read_app_log(spark, folder).agg(F.to_date(F.max("record_time")).alias("day")).first()["day"]
    return F.lit(last).cast("date")


def user_profile_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles without outliers, one row per registered user or form.

    A user's latest form counts. Birth years and birthdays are kept for ages of 0 to 100 on the
    log's last day; heights of 50 to 250 cm (metres are converted) and weights of 20 to 300 kg.
    Everything else becomes null. A missing birthday or gender is taken from the user's
    registration, a missing birth year from the birthday.
    """
    use_warehouse_clock(spark)
    registered = dim_columns(dimensions_of(spark, folder), "dim_user_info", "user_id",
                             {"registered_birthday": "birthday", "registered_gender": "gender"})
    return clean_profiles(read_profile_forms(spark, folder), registered, _last_day(spark, folder))


def latest_measures(readings: DataFrame) -> DataFrame:
    """Per user the latest plausible height and weight, each by itself, that a device measured."""
    moment = F.struct("sync_time", "seq")
    height, weight = plausible_height(F.col("height")), plausible_weight(F.col("weight"))
    return readings.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max_by(height, F.when(height.isNotNull(), moment)).alias("measured_height"),
        F.max_by(weight, F.when(weight.isNotNull(), moment)).alias("measured_weight"))


def _highest(scores: list[tuple[str, Column]]) -> Column:
    """The name with the highest positive score; the first of equals."""
    best = F.greatest(*[s for _, s in scores])
    return F.when(best > 0, F.coalesce(*[F.when(s == best, F.lit(name)) for name, s in scores]))


def behavior_tags(behavior: DataFrame, weights: DataFrame) -> DataFrame:
    """Per user the age band and kind of user that the categories of their behaviour speak for most."""
    columns = [c for _, _, c in AGE_BANDS] + [k for k, _ in USER_KINDS]
    counts = behavior.filter(F.col("category_id").isNotNull()).groupBy("user_id", "category_id").agg(F.count("*").alias("n"))
    scores = counts.join(weights, "category_id").groupBy("user_id").agg(
        *[F.coalesce(F.sum(F.col("n") * F.col(c)), F.lit(0)).alias(c) for c in columns])
    return scores.select("user_id", _highest([(band, F.col(c)) for band, _, c in AGE_BANDS]).alias("age_by_behavior"),
                         _highest([(kind, F.col(kind)) for kind, _ in USER_KINDS]).alias("kind_by_behavior"))


def profile_tags(profiles: DataFrame, behavior: DataFrame, weights: DataFrame, readings: DataFrame, today: Column) -> DataFrame:
    """Tags of every user with a profile or behaviour; see ``user_profile_tags``."""
    joined = profiles.join(behavior_tags(behavior, weights), "user_id", "full").join(latest_measures(readings), "user_id", "left")
    age = F.year(today) - F.col("birth_year")
    stated_age = F.coalesce(*[F.when(age >= first, F.lit(band)) for band, first, _ in reversed(AGE_BANDS)])
    stated_kind = F.coalesce(*[F.when(F.col("gender") == code, F.lit(kind)) for kind, code in USER_KINDS if code])
    return joined.select(
        "user_id", F.coalesce("age_by_behavior", stated_age).alias("age_tag"),
        F.coalesce("kind_by_behavior", stated_kind).alias("gender_tag"),
        F.coalesce("measured_height", "height").alias("height"), F.coalesce("measured_weight", "weight").alias("weight"),
        zodiac_sign(F.col("birthday")).alias("constellation"))


def user_profile_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Age band, kind of user, height, weight and star sign of every user.

    Each behaviour in a category adds that category's weights to the user's scores; the highest
    band and kind win. Users without such behaviour get the tags of their stated birth year and
    gender. A device's latest plausible reading goes before the height or weight on the form.
    """
    return profile_tags(user_profile_clean(spark, folder), dwd_user_behavior(spark, folder),
                        read_category_weights(spark, folder), read_device_readings(spark, folder), _last_day(spark, folder))


def user_behavior_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every behaviour with its user's cleaned profile and tags, as one flat table."""
    behavior, profiles = _stored_behavior(spark, folder), user_profile_clean(spark, folder)
    tags = profile_tags(profiles, behavior, read_category_weights(spark, folder), read_device_readings(spark, folder),
                        _last_day(spark, folder))
    users = tags.join(profiles.select("user_id", "birth_year", "birthday"), "user_id", "left")
    return behavior.join(users, "user_id", "left").select(
        *behavior.columns, "birth_year", "birthday", "height", "weight", "age_tag", "gender_tag", "constellation")


def _shares(behavior: DataFrame, column: str, name: str) -> DataFrame:
    """Per user a map from each value of ``column`` to its share of the user's behaviours that have one."""
    counts = behavior.filter(F.col(column).isNotNull()).groupBy("user_id", column).agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("user_id"))
    return counts.withColumn("share", share).groupBy("user_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(column, "share")))).alias(name))


def user_behavior_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: category and brand scores, price sensitivity, search words and social counts.

    - ``category_preference``, ``brand_preference``: each one's share of the user's behaviours;
    - ``price_sensitivity``: share of the order lines bought with an activity or coupon reduction;
    - ``search_keyword_tags``: all words the user searched for, the most used first (ties by word);
    - ``social_interaction``: numbers of comments and favourites.
    """
    behavior = _stored_behavior(spark, folder)
    trade, dims = trade_changes_of(spark, folder), dimensions_of(spark, folder)
    reduced = ((F.coalesce(F.col("split_activity_amount"), F.lit(0)) > 0)
               | (F.coalesce(F.col("split_coupon_amount"), F.lit(0)) > 0))
    sensitivity = order_lines(trade).groupBy("user_id").agg(F.avg(reduced.cast("double")).alias("price_sensitivity"))
    uses = behavior.select("user_id", F.explode("search_keywords").alias("word")).groupBy("user_id", "word").agg(
        F.count("*").alias("uses"))
    words = uses.groupBy("user_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct((-F.col("uses")).alias("rank"), "word"))), lambda x: x["word"]).alias("search_keyword_tags"))
    favorites = behavior.filter(F.col("event_type") == "favorite").groupBy("user_id").agg(F.count("*").alias("favorites"))
    written = comments(trade, dims).filter(~is_blank(F.col("user_id"))).groupBy("user_id").agg(F.count("*").alias("comments"))
    out = behavior.select("user_id").union(written.select("user_id")).distinct()
    for part in (_shares(behavior, "category_id", "category_preference"), _shares(behavior, "brand_id", "brand_preference"),
                 sensitivity, words, favorites, written):
        out = out.join(part, "user_id", "left")
    social = F.create_map(F.lit("comments"), F.coalesce("comments", F.lit(0)), F.lit("favorites"), F.coalesce("favorites", F.lit(0)))
    return out.select("user_id", "category_preference", "brand_preference", "price_sensitivity", "search_keyword_tags",
                      social.alias("social_interaction"))
