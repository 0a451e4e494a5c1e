"""Trade fact jobs: cleaned facts from the shop change log.

Facts are derived from typed slices of the change log (one source table, some
operations). Re-delivered events repeat an earlier version; wherever a fact is
an upsert table, the version with the largest (change time, offset) wins.
Dictionary lookups read the final ``dim_base_dic`` dimension table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.times import ms_compact_date, parse_time, ts_date
from tidemart.functions.values import integer, line_amount, integer_or_zero, money
from tidemart.operators.cdc import (changed_from_to, latest_by, row_image, source_db,
                                    source_table, table_events)
from tidemart.operators.dims import dim_columns, maintain_dimensions
from tidemart.session import use_warehouse_clock
from tidemart.sources.tables import read_config_changes, read_shop_changes, read_trade_changes

# Status codes of the shop database.
ORDER_UNPAID, ORDER_CANCELLED, ORDER_REFUND_REQUESTED, ORDER_REFUNDED = "1001", "1003", "1005", "1006"
PAID = "1602"
REFUND_APPROVED = "0705"
COMMENT_WINDOW_MS = 60_000
UNKNOWN_NAME = "N/A"

LINE_COLUMNS = ["id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
                "activity_rule_id", "coupon_id", "date_id", "create_time", "sku_num",
                "split_original_amount", "split_activity_amount", "split_coupon_amount",
                "split_total_amount", "ts_ms"]


def after(name: str) -> Column:
    return F.col("after")[name]


def dictionary(dims: DataFrame) -> DataFrame:
    """The code dictionary: ``dic_code, dic_name``."""
    return dim_columns(dims, "dim_base_dic", "dic_code", {"dic_name": "dic_name"})


def lookup(df: DataFrame, dic: DataFrame, code: str, name: str, how: str = "inner") -> DataFrame:
    """Join ``df.code`` to the dictionary, adding ``name``; an inner lookup drops unknown codes.

    The dictionary is the result of the dimension fold (an aggregation), so
    adaptive execution knows its measured size before planning this join and
    broadcasts it when it is small; counting it up front would run the fold twice.
    """
    d = dic.select(F.col("dic_code").alias(code), F.col("dic_name").alias(name))
    return df.join(d, code, how)


# --- order lines --------------------------------------------------------------------------

def line_values(a: Column) -> list[Column]:
    """The typed columns of an order line from its row image."""
    create_time = parse_time(a["create_time"])
    sku_num = integer(a["sku_num"])
    return [a["sku_id"].alias("sku_id"), a["sku_name"].alias("sku_name"), ts_date(create_time).alias("date_id"),
            create_time.alias("create_time"), sku_num.alias("sku_num"),
            line_amount(sku_num, money(a["order_price"])).alias("split_original_amount"),
            money(a["split_activity_amount"]).alias("split_activity_amount"),
            money(a["split_coupon_amount"]).alias("split_coupon_amount"),
            money(a["split_total_amount"]).alias("split_total_amount")]


def order_lines(trade: DataFrame) -> DataFrame:
    """Order lines joined to their order, activity and coupon (one row per line id).

    Every version of a line is joined to its order first, then the latest joined one
    counts: a version whose order is unknown never hides an earlier one. Activity and
    coupon are keyed by line id like the latest lines, so those joins reuse their
    partitioning.
    """
    lines = table_events(trade, "order_detail", ("c",)).select(
        after("id").alias("id"), after("order_id").alias("order_id"), "after", "sts", "seq").filter(F.col("id").isNotNull())
    activity = table_events(trade, "order_detail_activity", ("c",)).select(
        after("order_detail_id").alias("id"), after("activity_id").alias("activity_id"),
        after("activity_rule_id").alias("activity_rule_id"), "sts", "seq").filter(F.col("id").isNotNull())
    activity = latest_by(activity, ["id"], ["sts", "seq"]).drop("sts", "seq")
    coupon = table_events(trade, "order_detail_coupon", ("c",)).select(
        after("order_detail_id").alias("id"), after("coupon_id").alias("coupon_id"), "sts", "seq"
    ).filter(F.col("id").isNotNull())
    coupon = latest_by(coupon, ["id"], ["sts", "seq"]).drop("sts", "seq")
    orders = table_events(trade, "order_info", ("c",)).select(
        after("id").alias("order_id"), after("user_id").alias("user_id"),
        after("province_id").alias("province_id"), "sts", "seq").filter(F.col("order_id").isNotNull())
    orders = latest_by(orders, ["order_id"], ["sts", "seq"]).drop("sts", "seq")
    lines = latest_by(lines.join(orders, "order_id"), ["id"], ["sts", "seq"])

    shaped = lines.select("id", "order_id", "user_id", "province_id", *line_values(F.col("after")), F.col("sts").alias("ts_ms"))
    return shaped.join(activity, "id", "left").join(coupon, "id", "left").select(*LINE_COLUMNS)


def _cancellations(trade: DataFrame) -> DataFrame:
    ev = table_events(trade, "order_info", ("u",)).filter(
        changed_from_to("order_status", ORDER_UNPAID, ORDER_CANCELLED))
    ev = ev.select(after("id").alias("order_id"), after("operate_time").alias("operate_time"), "sts", "seq")
    return latest_by(ev.filter(F.col("order_id").isNotNull()), ["order_id"], ["sts", "seq"])


def order_cancellations(trade: DataFrame) -> DataFrame:
    """Lines of orders cancelled before payment (1001 -> 1003), keyed by line id."""
    cancels = _cancellations(trade).select(
        "order_id", parse_time(F.col("operate_time")).alias("cancel_time"), F.col("sts").alias("cancel_ms"))
    lines = order_lines(trade).drop("create_time", "date_id", "ts_ms")
    j = lines.join(cancels, "order_id")
    cols = [c if c != "create_time" else "cancel_time" for c in LINE_COLUMNS]
    return j.select(*[
        ts_date(F.col("cancel_time")).alias("date_id") if c == "date_id"
        else F.col("cancel_ms").alias("ts_ms") if c == "ts_ms" else F.col(c) for c in cols])


def payments(trade: DataFrame, dic: DataFrame) -> DataFrame:
    """Successful payments with a known payment type, the latest per order."""
    ev = table_events(trade, "payment_info", ("u",)).filter(changed_from_to("payment_status", None, PAID))
    ev = ev.select(after("order_id").alias("order_id"), after("payment_type").alias("payment_type_code"),
                   after("callback_time").alias("callback_text"), "sts", "seq")
    ev = lookup(ev, dic, "payment_type_code", "payment_type_name")
    return latest_by(ev.filter(F.col("order_id").isNotNull()), ["order_id"], ["sts", "seq"])


def payment_success(trade: DataFrame, dims: DataFrame) -> DataFrame:
    """Paid order lines: each successful payment joined to the lines of its order."""
    pays = payments(trade, dictionary(dims))
    lines = order_lines(trade)
    j = lines.join(pays, "order_id")
    return j.select(
        F.col("id").alias("order_detail_id"), "order_id", "user_id", "sku_id", "sku_name", "province_id",
        "activity_id", "activity_rule_id", "coupon_id", "payment_type_code", "payment_type_name",
        parse_time(F.col("callback_text")).alias("callback_time"), "sku_num", "split_original_amount",
        "split_activity_amount", "split_coupon_amount",
        F.col("split_total_amount").alias("split_payment_amount"), F.col("sts").alias("ts_ms"))


def refund_requests(trade: DataFrame, dims: DataFrame) -> DataFrame:
    """Refund requests with the order's province and the refund type and reason names.

    Of a request's versions the latest that finds its order and both names counts.
    """
    dic = dictionary(dims)
    refunds = table_events(trade, "order_refund_info", ("c",)).select(
        after("id").alias("id"), "after", "sts", "seq").filter(F.col("id").isNotNull())
    updates = table_events(trade, "order_info", ("u",)).filter(
        after("order_status") == F.lit(ORDER_REFUND_REQUESTED)).select(
        after("id").alias("order_id"), after("province_id").alias("province_id"), "sts", "seq")
    updates = latest_by(updates.filter(F.col("order_id").isNotNull()), ["order_id"], ["sts", "seq"])
    a = F.col("after")
    create_time = parse_time(a["create_time"])
    shaped = refunds.select(
        "id", a["user_id"].alias("user_id"), a["order_id"].alias("order_id"), a["sku_id"].alias("sku_id"),
        ts_date(create_time).alias("date_id"), create_time.alias("create_time"),
        a["refund_type"].alias("refund_type_code"), a["refund_reason_type"].alias("refund_reason_type_code"),
        a["refund_reason_txt"].alias("refund_reason_txt"), integer(a["refund_num"]).alias("refund_num"),
        money(a["refund_amount"]).alias("refund_amount"), F.col("sts").alias("ts_ms"), "seq")
    j = shaped.join(updates.select("order_id", "province_id"), "order_id")
    j = lookup(j, dic, "refund_type_code", "refund_type_name")
    j = lookup(j, dic, "refund_reason_type_code", "refund_reason_type_name")
    return latest_by(j, ["id"], ["ts_ms", "seq"]).select("id", "user_id", "order_id", "sku_id", "province_id", "date_id", "create_time",
                    "refund_type_code", "refund_type_name", "refund_reason_type_code",
                    "refund_reason_type_name", "refund_reason_txt", "refund_num", "refund_amount", "ts_ms")


def refund_success(trade: DataFrame) -> DataFrame:
    """Paid refunds: refund payment 1602, matched to the approved request and the refunded order."""
    def latest(table: str) -> DataFrame:
        ev = table_events(trade, table, ("r", "u")).select(after("id").alias("key"), "after", "ts_ms", "seq")
        return latest_by(ev.filter(F.col("key").isNotNull()), ["key"], ["ts_ms", "seq"])

    pays = latest("refund_payment").filter(after("refund_status") == F.lit(PAID)).select(
        F.col("key").alias("id"), after("order_id").alias("order_id"), after("sku_id").alias("sku_id"),
        after("payment_type").alias("payment_type_code"), after("callback_time").alias("callback_text"),
        money(after("total_amount")).alias("refund_amount"), F.col("ts_ms").alias("ts_ms"))
    requests = latest("order_refund_info").filter(
        after("refund_status") == F.lit(REFUND_APPROVED)).select(
        after("order_id").alias("order_id"), after("sku_id").alias("sku_id"),
        integer(after("refund_num")).alias("refund_num"), F.col("ts_ms").alias("req_ms"),
        F.col("seq").alias("req_seq"))
    orders = latest("order_info").filter(after("order_status") == F.lit(ORDER_REFUNDED)).select(
        F.col("key").alias("order_id"), after("user_id").alias("user_id"),
        after("province_id").alias("province_id"))
    matched = pays.join(requests, ["order_id", "sku_id"])
    matched = latest_by(matched, ["id"], ["req_ms", "req_seq"])
    j = matched.join(orders, "order_id")
    callback_time = parse_time(F.col("callback_text"))
    return j.select("id", "user_id", "order_id", "sku_id", "province_id", "payment_type_code",
                    ts_date(callback_time).alias("date_id"), callback_time.alias("callback_time"),
                    "refund_num", "refund_amount", "ts_ms")


def comments(trade: DataFrame, dims: DataFrame) -> DataFrame:
    """Comment facts with the rating name; deletes and unknown ratings drop out."""
    ev = table_events(trade, "comment_info").filter(F.col("after").isNotNull()).select(
        after("id").alias("id"), after("user_id").alias("user_id"), after("sku_id").alias("sku_id"),
        after("appraise").alias("appraise"), after("comment_txt").alias("comment_txt"), "sts", "seq")
    ev = lookup(ev, dictionary(dims), "appraise", "appraise_name")
    last = latest_by(ev.filter(F.col("id").isNotNull()), ["id"], ["sts", "seq"])
    return last.select("id", "user_id", "sku_id", "appraise", "appraise_name", "comment_txt",
                       F.col("sts").alias("ts"))


def cart_additions(trade: DataFrame, keep_capture_time: bool = False) -> DataFrame:
    """Cart additions: inserted lines, and the increase of non-decreasing quantity updates.

    ``keep_capture_time`` adds ``capture_ms`` (the envelope time), the order in
    which the additions arrive on the topic.
    """
    ev = table_events(trade, "cart_info", ("c", "u"))
    new = integer(after("sku_num"))
    old = integer(F.col("before")["sku_num"])
    added = (F.when(F.col("op") == "c", new)
             .when((F.col("op") == "u") & (new >= old), new - old))
    extra = [F.col("ts_ms").alias("capture_ms")] if keep_capture_time else []
    return ev.select("seq", after("id").alias("id"), after("user_id").alias("user_id"),
                     after("sku_id").alias("sku_id"), added.alias("sku_num"),
                     F.col("sts").alias("ts_ms"), *extra).filter(F.col("sku_num").isNotNull())


def comment_order_changes(trade: DataFrame, dims: DataFrame) -> DataFrame:
    """Each comment change joined to every change of its order within one minute (bounds included)."""
    c = table_events(trade, "comment_info", ("c", "u", "r"))
    c = c.select("seq", "ts_ms", source_db().alias("db"), source_table().alias("table"),
                 F.col("source")["server_id"].alias("server_id"), after("appraise").alias("appraise"),
                 after("comment_txt").alias("commentTxt"), "op", after("nick_name").alias("nick_name"),
                 after("create_time").alias("create_time"), after("user_id").alias("user_id"),
                 after("sku_id").alias("sku_id"), after("id").alias("id"), after("spu_id").alias("spu_id"),
                 after("order_id").alias("order_id"))
    c = lookup(c, dictionary(dims), "appraise", "dic_name", "left")
    c = c.withColumn("dic_name", F.coalesce("dic_name", F.lit(UNKNOWN_NAME)))
    o = table_events(trade, "order_info").select(
        F.col("seq").alias("info_seq"), F.col("op").alias("info_op"), F.col("ts_ms").alias("info_tm_ms"),
        row_image().alias("info"))
    o = o.withColumn("info_order_id", F.col("info")["id"])
    cond = ((c["order_id"] == o["info_order_id"])
            & o["info_tm_ms"].between(c["ts_ms"] - COMMENT_WINDOW_MS, c["ts_ms"] + COMMENT_WINDOW_MS))
    j = c.join(o, cond)
    return j.select("seq", "info_seq", "ts_ms", "db", "table", "server_id", "appraise", "commentTxt", "op",
                    "nick_name", "create_time", "user_id", "sku_id", "id", "spu_id", "order_id", "dic_name",
                    "info_op", "info_tm_ms", "info", ms_compact_date(F.col("ts_ms")).alias("ds"))


CART_TEXT_COLUMNS = ("create_time", "user_id", "sku_id", "sku_name", "operate_time")
CART_INT_COLUMNS = ("is_ordered", "sku_num")


def cart_state_cells(cart_events: DataFrame) -> DataFrame:
    """Cart changes as mergeable cells: per (cart line, day) each column's value and its position.

    A position is (capture time, offset). Integers count a missing value as 0,
    so they always carry the event's position; text columns carry a position
    only where the event has a value.
    """
    pos = F.struct(F.col("ts_ms"), F.col("seq"))
    cols = []
    for c in CART_INT_COLUMNS:
        cols += [F.coalesce(integer(after(c)).try_cast("int"), F.lit(0)).alias(c), pos.alias(f"{c}_pos")]
    for c in CART_TEXT_COLUMNS:
        cols += [after(c).alias(c), F.when(after(c).isNotNull(), pos).alias(f"{c}_pos")]
    return cart_events.select(after("id").alias("id"), ms_compact_date(F.col("ts_ms")).alias("ds"), "ts_ms", *cols)


def merge_cart_cells(cells: DataFrame) -> DataFrame:
    """Merge cells per (cart line, day): each column keeps its value of the latest position.

    The merge is associative and idempotent: merging stored cells with new
    ones, or the same cells twice, gives the same table as one merge of all.
    """
    cols = []
    for c in CART_INT_COLUMNS + CART_TEXT_COLUMNS:
        cols += [F.max_by(c, f"{c}_pos").alias(c), F.max(f"{c}_pos").alias(f"{c}_pos")]
    return cells.groupBy("id", "ds").agg(F.max("ts_ms").alias("ts_ms"), *cols)


def cart_state_view(merged: DataFrame) -> DataFrame:
    """The published daily cart-line table (positions dropped, times parsed)."""
    return merged.select("id", "ds", "ts_ms", "is_ordered", "sku_num",
                         parse_time(F.col("create_time")).alias("create_time"), "user_id", "sku_id",
                         "sku_name", parse_time(F.col("operate_time")).alias("operate_time"))


def cart_state_rows(cart_events: DataFrame) -> DataFrame:
    """Merge cart changes column by column into one row per (cart line, day).

    Per column the non-null value of the latest event (capture time, offset)
    that has one wins; integers count a missing value as 0, so they always
    take the latest event's value.
    """
    return cart_state_view(merge_cart_cells(cart_state_cells(cart_events)))


def cart_state_events(trade: DataFrame) -> DataFrame:
    return table_events(trade, "cart_info", ("c", "u", "r")).filter(after("id").isNotNull())


# --- jobs -----------------------------------------------------------------------------------

def trade_changes_of(spark: SparkSession, folder: str) -> DataFrame:
    """The trade change log of a folder of raw tables, with the warehouse clock set."""
    use_warehouse_clock(spark)
    return read_trade_changes(spark, folder)


def dimensions_of(spark: SparkSession, folder: str) -> DataFrame:
    """The maintained dimension tables of a folder of raw tables."""
    return maintain_dimensions(read_shop_changes(spark, folder), read_config_changes(spark, folder))


def dwd_order_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with order, activity and coupon, keyed by line id."""
    return order_lines(trade_changes_of(spark, folder))


def dwd_order_cancel(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of orders cancelled before payment, keyed by line id."""
    return order_cancellations(trade_changes_of(spark, folder))


def dwd_payment_success(spark: SparkSession, folder: str) -> DataFrame:
    """Paid order lines with the payment type name, keyed by line id."""
    return payment_success(trade_changes_of(spark, folder), dimensions_of(spark, folder))


def dwd_order_refund(spark: SparkSession, folder: str) -> DataFrame:
    """Refund requests with province and names, keyed by refund id."""
    return refund_requests(trade_changes_of(spark, folder), dimensions_of(spark, folder))


def dwd_refund_success(spark: SparkSession, folder: str) -> DataFrame:
    """Paid refunds keyed by refund payment id."""
    return refund_success(trade_changes_of(spark, folder))


def dwd_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Comment facts with rating names, keyed by comment id."""
    return comments(trade_changes_of(spark, folder), dimensions_of(spark, folder))


def dwd_cart_add(spark: SparkSession, folder: str) -> DataFrame:
    """The cart-addition changelog."""
    return cart_additions(trade_changes_of(spark, folder))


def dwd_comment_order(spark: SparkSession, folder: str) -> DataFrame:
    """Wide comments joined to order changes within one minute."""
    return comment_order_changes(trade_changes_of(spark, folder), dimensions_of(spark, folder))


def cart_state(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cart-line state, one row per (cart line, day)."""
    return cart_state_rows(cart_state_events(trade_changes_of(spark, folder)))
