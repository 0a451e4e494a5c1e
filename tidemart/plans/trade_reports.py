"""Daily and per-entity trade reports over the fact tables and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.times import ts_date
from tidemart.functions.values import money, zero_if_null
from tidemart.operators.cdc import latest_by, row_image, table_events
from tidemart.operators.dims import dim_columns, dim_table
from tidemart.plans.trade_facts import (dimensions_of, trade_changes_of, comments, order_cancellations, order_lines,
                                        payment_success, refund_requests, refund_success)
from tidemart.plans.trade_summaries import province_names, sku_dimension
from tidemart.functions.values import integer
from tidemart.sources.stores import stored

AMOUNT_SUM = "decimal(26,2)"
RATINGS = {"good": "1201", "medium": "1202", "bad": "1203", "auto": "1204"}
QUANTILE_ACCURACY = 100_000
# Star signs by (month, day) ranges, bounds included; Capricorn wraps the year.
ZODIAC_SIGNS = [
    ("Capricorn", (12, 22), (1, 19)), ("Aquarius", (1, 20), (2, 18)), ("Pisces", (2, 19), (3, 20)),
    ("Aries", (3, 21), (4, 19)), ("Taurus", (4, 20), (5, 20)), ("Gemini", (5, 21), (6, 21)),
    ("Cancer", (6, 22), (7, 22)), ("Leo", (7, 23), (8, 22)), ("Virgo", (8, 23), (9, 22)),
    ("Libra", (9, 23), (10, 23)), ("Scorpio", (10, 24), (11, 22)), ("Sagittarius", (11, 23), (12, 21)),
]


def _sum_money(col: str, data_type: str = "decimal(16,2)"):
    return F.sum(zero_if_null(F.col(col), data_type))


def order_line_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order line with the times it was ordered, paid, cancelled and refunded."""
    trade, dims = trade_changes_of(spark, folder), dimensions_of(spark, folder)
    lines = order_lines(trade).select("id", "order_id", "sku_id", F.col("create_time").alias("ordered_time"))
    paid = payment_success(trade, dims).select(F.col("order_detail_id").alias("id"),
                                               F.col("callback_time").alias("paid_time"))
    cancelled = order_cancellations(trade).select("id", "cancel_time")
    requested = refund_requests(trade, dims).groupBy("order_id", "sku_id").agg(
        F.min("create_time").alias("refund_request_time"))
    refunded = refund_success(trade).groupBy("order_id", "sku_id").agg(F.min("callback_time").alias("refunded_time"))
    j = (lines.join(paid, "id", "left").join(cancelled, "id", "left")
         .join(requested, ["order_id", "sku_id"], "left").join(refunded, ["order_id", "sku_id"], "left"))
    state = (F.when(F.col("refunded_time").isNotNull(), "refunded")
             .when(F.col("refund_request_time").isNotNull(), "refund_requested")
             .when(F.col("paid_time").isNotNull(), "paid")
             .when(F.col("cancel_time").isNotNull(), "cancelled").otherwise("unpaid"))
    return j.select("id", "order_id", "sku_id", "ordered_time", "paid_time", "cancel_time",
                    "refund_request_time", "refunded_time", state.alias("state"))


def daily_trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders placed, paid, cancelled and refunded amounts."""
    trade, dims = trade_changes_of(spark, folder), dimensions_of(spark, folder)
    zero = F.lit(0).cast(AMOUNT_SUM)
    orders = order_lines(trade).groupBy(F.col("date_id").alias("cur_date")).agg(
        F.count_distinct("order_id").alias("order_count"),
        _sum_money("split_total_amount").cast(AMOUNT_SUM).alias("order_amount"))
    orders = orders.select("cur_date", "order_count", "order_amount", zero.alias("paid_amount"),
                           zero.alias("cancel_amount"), zero.alias("refund_amount"))

    def amounts(df: DataFrame, date_col, amount: str, target: str) -> DataFrame:
        agg = df.groupBy(date_col.alias("cur_date")).agg(_sum_money(amount).cast(AMOUNT_SUM).alias(target))
        cols = {"order_count": F.lit(0).cast("bigint"), "order_amount": zero, "paid_amount": zero,
                "cancel_amount": zero, "refund_amount": zero}
        cols[target] = F.col(target)
        return agg.select("cur_date", *[c.alias(n) for n, c in cols.items()])

    paid = amounts(payment_success(trade, dims), ts_date(F.col("callback_time")), "split_payment_amount",
                   "paid_amount")
    cancelled = amounts(order_cancellations(trade), F.col("date_id"), "split_total_amount", "cancel_amount")
    refunded = amounts(refund_success(trade), F.col("date_id"), "refund_amount", "refund_amount")
    allrows = orders.unionByName(paid).unionByName(cancelled).unionByName(refunded).filter(
        F.col("cur_date").isNotNull())
    return allrows.groupBy("cur_date").agg(
        F.sum("order_count").alias("order_count"),
        *[F.sum(c).cast(AMOUNT_SUM).alias(c) for c in
          ("order_amount", "paid_amount", "cancel_amount", "refund_amount")])


def _orders_by(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct orders and amounts per key, counting distinct orders in two aggregation steps."""
    per_order = lines.groupBy(*keys, "order_id").agg(
        _sum_money("split_total_amount").alias("amount"),
        F.sum(zero_if_null(F.col("sku_num"), "bigint")).alias("sku_num"),
        F.sum(zero_if_null(F.col("split_original_amount"), "decimal(33,4)")).alias("original"))
    return per_order.groupBy(*keys).agg(
        F.count("order_id").alias("order_count"), F.sum("sku_num").alias("sku_num"),
        F.sum("amount").cast(AMOUNT_SUM).alias("order_amount"),
        F.sum("original").cast("decimal(38,4)").alias("original_amount"))


def province_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order count and amount by province, with the province name."""
    lines = order_lines(trade_changes_of(spark, folder)).withColumnRenamed("date_id", "cur_date")
    agg = _orders_by(lines, ["cur_date", "province_id"])
    named = agg.join(province_names(dimensions_of(spark, folder)), "province_id", "left")
    return named.select("cur_date", "province_id", F.coalesce("province_name", F.lit("")).alias("province_name"),
                        "order_count", "order_amount")


def sku_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quantity, order count and amounts per SKU."""
    lines = order_lines(trade_changes_of(spark, folder)).withColumnRenamed("date_id", "cur_date")
    agg = _orders_by(lines, ["cur_date", "sku_id"])
    return agg.select("cur_date", "sku_id", "order_count", "sku_num", "original_amount", "order_amount")


def category_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order amount and quantity by top-level category."""
    dims = dimensions_of(spark, folder)
    skus = sku_dimension(dims).select("sku_id", "category1_id", "category1_name")
    lines = order_lines(trade_changes_of(spark, folder)).withColumnRenamed("date_id", "cur_date")
    lines = lines.join(skus, "sku_id", "left")
    agg = _orders_by(lines, ["cur_date", "category1_id", "category1_name"])
    return agg.select("cur_date", "category1_id", "category1_name", "order_count", "sku_num", "order_amount")


def sku_pairs(lines: DataFrame) -> DataFrame:
    """SKUs ordered together, with how much more often than by chance (``lift``).

    The distinct SKUs of each order are stored, as pairs, SKU totals and the number of orders all come
    from them, and joined to themselves: an order with very many SKUs is then split over several tasks.
    """
    held = stored(lines.filter(F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct(), "skus-of-orders")
    orders = held.select("order_id").distinct().count()
    totals = held.groupBy("sku_id").agg(F.count("*").alias("orders"))
    first, second = (held.select("order_id", F.col("sku_id").alias(f"sku_id_{side}")) for side in ("1", "2"))
    together = first.join(second, "order_id").filter(F.col("sku_id_1") < F.col("sku_id_2")).groupBy("sku_id_1", "sku_id_2").agg(
        F.count("*").alias("orders_together"))
    for side in ("1", "2"):
        together = together.join(totals.select(F.col("sku_id").alias(f"sku_id_{side}"), F.col("orders").alias(f"orders_{side}")),
                                 f"sku_id_{side}")
    by_chance = F.col("orders_1").cast("double") * F.col("orders_2")
    return together.select("sku_id_1", "sku_id_2", "orders_together", "orders_1", "orders_2",
                           (F.col("orders_together").cast("double") * orders / by_chance).alias("lift"))


def sku_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of SKUs that some order holds together."""
    return sku_pairs(order_lines(trade_changes_of(spark, folder)))


def user_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: orders, lines, amount, first and last order time."""
    lines = order_lines(trade_changes_of(spark, folder)).filter(F.col("user_id").isNotNull())
    per_order = lines.groupBy("user_id", "order_id").agg(
        F.count("*").alias("lines"), _sum_money("split_total_amount").alias("amount"),
        F.min("create_time").alias("first"), F.max("create_time").alias("last"))
    return per_order.groupBy("user_id").agg(
        F.count("*").alias("order_count"), F.sum("lines").alias("line_count"),
        F.sum("amount").cast(AMOUNT_SUM).alias("order_amount"),
        F.min("first").alias("first_order_time"), F.max("last").alias("last_order_time"))


def refund_rate_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Per SKU: quantity ordered, quantity refunded and their ratio."""
    trade = trade_changes_of(spark, folder)
    ordered = order_lines(trade).filter(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.sum("sku_num").alias("ordered_num"))
    refunded = refund_success(trade).filter(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.sum("refund_num").alias("refunded_num"))
    j = ordered.join(refunded, "sku_id", "full")
    o = zero_if_null(F.col("ordered_num"), "bigint")
    r = zero_if_null(F.col("refunded_num"), "bigint")
    return j.select("sku_id", o.alias("ordered_num"), r.alias("refunded_num"),
                    F.when(o != 0, r.cast("double") / o.cast("double")).alias("refund_rate"))


def comment_rating_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Per SKU: good, medium, bad and automatic ratings and the share of good ones."""
    c = comments(trade_changes_of(spark, folder), dimensions_of(spark, folder)).filter(F.col("sku_id").isNotNull())
    agg = c.groupBy("sku_id").agg(*[F.count_if(F.col("appraise") == code).alias(name)
                                    for name, code in RATINGS.items()], F.count("*").alias("total"))
    return agg.withColumn("good_rate", F.col("good").cast("double") / F.col("total").cast("double"))


def payment_type_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily paid amount, orders and lines by payment type."""
    p = payment_success(trade_changes_of(spark, folder), dimensions_of(spark, folder))
    per_order = p.groupBy(ts_date(F.col("callback_time")).alias("cur_date"), "payment_type_code",
                          "payment_type_name", "order_id").agg(
        F.count("*").alias("lines"), _sum_money("split_payment_amount").alias("amount"))
    return per_order.groupBy("cur_date", "payment_type_code", "payment_type_name").agg(
        F.count("*").alias("paid_orders"), F.sum("lines").alias("paid_lines"),
        F.sum("amount").cast(AMOUNT_SUM).alias("paid_amount"))


def cart_open_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cart lines whose latest change leaves them neither deleted nor ordered."""
    ev = table_events(trade_changes_of(spark, folder), "cart_info", ("c", "u", "r", "d"))
    ev = ev.select(row_image()["id"].alias("id"), "op", "after", "sts", "seq").filter(F.col("id").isNotNull())
    last = latest_by(ev, ["id"], ["sts", "seq"])
    a = F.col("after")
    open_lines = last.filter((F.col("op") != "d") & (a["is_ordered"] == "0"))
    return open_lines.select("id", a["user_id"].alias("user_id"), a["sku_id"].alias("sku_id"),
                             integer(a["sku_num"]).alias("sku_num"),
                             F.timestamp_millis(F.col("sts")).alias("last_change_time"))


def dim_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Codes used by facts that their dimension or dictionary lacks, with their use counts."""
    trade, dims = trade_changes_of(spark, folder), dimensions_of(spark, folder)
    lines = order_lines(trade)

    def uses(df: DataFrame, fact: str, column: str, code, dim: str) -> DataFrame:
        return df.select(F.lit(fact).alias("fact"), F.lit(column).alias("column_name"), code.alias("code"),
                         F.lit(dim).alias("dim_table")).filter(F.col("code").isNotNull())

    def event_uses(table: str, column: str) -> DataFrame:
        return uses(table_events(trade, table), table, column, F.col("after")[column], "dim_base_dic")

    all_uses = (uses(lines, "order_detail", "sku_id", F.col("sku_id"), "dim_sku_info")
                .unionByName(uses(lines, "order_detail", "province_id", F.col("province_id"), "dim_base_province"))
                .unionByName(event_uses("comment_info", "appraise"))
                .unionByName(event_uses("payment_info", "payment_type"))
                .unionByName(event_uses("order_refund_info", "refund_type"))
                .unionByName(event_uses("order_refund_info", "refund_reason_type")))
    counted = all_uses.groupBy("fact", "column_name", "code", "dim_table").agg(F.count("*").alias("uses"))
    keys = dims.select(F.col("sink_table").alias("dim_table"), F.col("row_key").alias("code"))
    return counted.join(keys, ["dim_table", "code"], "left_anti").select(
        "fact", "column_name", "code", "dim_table", "uses")


def order_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's header total against the sum of its line totals."""
    trade = trade_changes_of(spark, folder)
    headers = table_events(trade, "order_info", ("c",)).select(
        F.col("after")["id"].alias("order_id"), F.col("after")["total_amount"].alias("total"), "sts", "seq")
    headers = latest_by(headers.filter(F.col("order_id").isNotNull()), ["order_id"], ["sts", "seq"])
    totals = order_lines(trade).groupBy("order_id").agg(
        F.count("*").alias("lines"), _sum_money("split_total_amount").cast(AMOUNT_SUM).alias("lines_total"))
    j = headers.join(totals, "order_id", "left")
    header = money(F.col("total"))
    lines_total = F.coalesce(F.col("lines_total"), F.lit(0).cast(AMOUNT_SUM))
    diff = (header - lines_total).cast("decimal(27,2)")
    return j.select("order_id", F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
                    header.alias("header_total"), lines_total.alias("lines_total"), diff.alias("diff"),
                    F.coalesce(diff == 0, F.lit(False)).alias("matched"))


def province_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of order value per province and day."""
    lines = order_lines(trade_changes_of(spark, folder))
    per_order = lines.groupBy("order_id").agg(
        _sum_money("split_total_amount").alias("value"), F.min("date_id").alias("cur_date"),
        F.max("province_id").alias("province_id"))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    agg = per_order.groupBy("cur_date", "province_id").agg(F.count("*").alias("orders"), q.alias("q"))
    return agg.select("cur_date", "province_id", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def dim_get_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """SKU dimension rows of every SKU sold on an order line."""
    keys = order_lines(trade_changes_of(spark, folder)).select("sku_id").filter(F.col("sku_id").isNotNull()).distinct()
    sku = dim_table(dimensions_of(spark, folder), "dim_sku_info").select(F.col("row_key").alias("sku_id"), "cells")
    return sku.join(keys, "sku_id", "left_semi")


def zodiac_sign(birthday) -> F.Column:
    md = F.month(birthday) * 100 + F.dayofmonth(birthday)
    expr = None
    for name, (m1, d1), (m2, d2) in ZODIAC_SIGNS:
        lo, hi = m1 * 100 + d1, m2 * 100 + d2
        cond = (md >= lo) | (md <= hi) if lo > hi else md.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def user_zodiac_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Star sign of every registered user from the birthday in the user dimension."""
    users = dim_columns(dimensions_of(spark, folder), "dim_user_info", "user_id", {"birthday_text": "birthday"})
    birthday = F.expr("try_to_date(birthday_text, 'yyyy-MM-dd')")
    return users.select("user_id", birthday.alias("birthday")).withColumn("sign", zodiac_sign(F.col("birthday")))
