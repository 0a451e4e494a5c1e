"""Trade fact streams: stream-stream joins over the change topic.

Every event gets its database change time as event time, with a watermark
delay that covers capture stalls (change time may lag capture by minutes).
Joins carry event-time bounds, so join state is dropped once the watermark
passes them; outer joins emit a line without a match only after its bound
has passed. The sinks are upsert topics: the final table keeps, per key, the
joined row of the latest versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.times import parse_time, ts_date
from tidemart.functions.values import integer, line_amount, money
from tidemart.operators.cdc import row_image, source_db, source_ms, source_table
from tidemart.plans.trade_facts import COMMENT_WINDOW_MS, LINE_COLUMNS, UNKNOWN_NAME, dictionary, lookup
from tidemart.streaming.runner import run_until_caught_up

CHANGE_DELAY = "1 hour"
LINE_BOUND_MS = 10_000
COMMENT_DELAY = "3 seconds"


def _timed(changes: DataFrame, delay: str) -> DataFrame:
    """Change events with ``sts`` (change time, ms) and event time ``et`` under a watermark."""
    ev = changes.withColumn("sts", source_ms()).withColumn("et", F.timestamp_millis(F.col("sts")))
    return ev.withWatermark("et", delay)


def _within(left_time: str, right_time: str, bound_ms: int):
    bound = F.expr(f"INTERVAL {bound_ms} MILLISECONDS")
    return (F.col(right_time) >= F.col(left_time) - bound) & (F.col(right_time) <= F.col(left_time) + bound)


def order_line_versions(changes: DataFrame, bound_ms: int = LINE_BOUND_MS, delay: str = CHANGE_DELAY) -> DataFrame:
    """Joined order-line versions: line inserts with their order insert, activity and coupon.

    A match counts only within ``bound_ms`` of the line's change time. Each
    output row carries ``pos``, the positions of its inputs, for choosing the
    latest version per line.
    """
    ev = _timed(changes, delay)
    a = F.col("after")
    ins = ev.filter(F.col("op") == "c")
    lines = ins.filter(source_table() == "order_detail").select(
        a["id"].alias("id"), a["order_id"].alias("order_id"), a["sku_id"].alias("sku_id"),
        a["sku_name"].alias("sku_name"), a["create_time"].alias("create_text"), a["sku_num"].alias("sku_num_text"),
        a["order_price"].alias("price_text"), a["split_activity_amount"].alias("act_text"),
        a["split_coupon_amount"].alias("coupon_text"), a["split_total_amount"].alias("total_text"),
        F.col("sts").alias("ts_ms"), F.col("seq").alias("line_seq"), F.col("et").alias("line_et"))
    orders = ins.filter(source_table() == "order_info").select(
        a["id"].alias("o_order_id"), a["user_id"].alias("user_id"), a["province_id"].alias("province_id"),
        F.struct(F.col("sts"), F.col("seq")).alias("o_pos"), F.col("et").alias("o_et"))
    acts = ins.filter(source_table() == "order_detail_activity").select(
        a["order_detail_id"].alias("a_id"), a["activity_id"].alias("activity_id"),
        a["activity_rule_id"].alias("activity_rule_id"), F.struct(F.col("sts"), F.col("seq")).alias("a_pos"),
        F.col("et").alias("a_et"))
    coupons = ins.filter(source_table() == "order_detail_coupon").select(
        a["order_detail_id"].alias("c_id"), a["coupon_id"].alias("coupon_id"),
        F.struct(F.col("sts"), F.col("seq")).alias("c_pos"), F.col("et").alias("c_et"))
    j = lines.join(orders, (F.col("order_id") == F.col("o_order_id")) & _within("line_et", "o_et", bound_ms))
    j = j.drop("o_et", "o_order_id")
    j = j.join(acts, (F.col("id") == F.col("a_id")) & _within("line_et", "a_et", bound_ms), "leftOuter")
    j = j.drop("a_et", "a_id")
    j = j.join(coupons, (F.col("id") == F.col("c_id")) & _within("line_et", "c_et", bound_ms), "leftOuter")
    j = j.drop("c_et", "c_id")
    create_time = parse_time(F.col("create_text"))
    sku_num = integer(F.col("sku_num_text"))
    return j.select(
        "id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id", "activity_rule_id",
        "coupon_id", ts_date(create_time).alias("date_id"), create_time.alias("create_time"),
        sku_num.alias("sku_num"),
        line_amount(sku_num, money(F.col("price_text"))).alias("split_original_amount"),
        money(F.col("act_text")).alias("split_activity_amount"),
        money(F.col("coupon_text")).alias("split_coupon_amount"),
        money(F.col("total_text")).alias("split_total_amount"), "ts_ms",
        F.struct(F.col("ts_ms"), F.col("line_seq"), F.col("o_pos"), F.col("a_pos"), F.col("c_pos")).alias("pos"))


def latest_line_versions(versions: DataFrame) -> DataFrame:
    """The upsert table behind the order-line topic: the latest joined version per line id."""
    return versions.groupBy("id").agg(F.max_by(F.struct(*[c for c in LINE_COLUMNS if c != "id"]), "pos").alias("v")
                                      ).select("id", "v.*")


def run_order_line_topic(changes: DataFrame, output: str, checkpoint: str) -> None:
    """Append joined line versions to ``output`` as they are emitted."""
    writer = order_line_versions(changes).writeStream.outputMode("append").format("parquet").option("path", output)
    run_until_caught_up(writer, checkpoint)


def comment_order_stream(changes: DataFrame, dims: DataFrame, delay: str = COMMENT_DELAY) -> DataFrame:
    """Comment changes joined to order changes within one minute, watermarks on both sides.

    Rating names are looked up in the dictionary as it is when each
    micro-batch runs (a stream-static join re-reads the dimension table).
    """
    ev = changes.withColumn("et", F.timestamp_millis(F.col("ts_ms"))).withWatermark("et", delay)
    a = F.col("after")
    c = ev.filter((source_table() == "comment_info") & F.col("op").isin("c", "u", "r")).select(
        "seq", "ts_ms", source_db().alias("db"), source_table().alias("table"),
        F.col("source")["server_id"].alias("server_id"), a["appraise"].alias("appraise"),
        a["comment_txt"].alias("commentTxt"), "op", a["nick_name"].alias("nick_name"),
        a["create_time"].alias("create_time"), a["user_id"].alias("user_id"), a["sku_id"].alias("sku_id"),
        a["id"].alias("id"), a["spu_id"].alias("spu_id"), a["order_id"].alias("order_id"), F.col("et").alias("c_et"))
    o = ev.filter(source_table() == "order_info").select(
        F.col("seq").alias("info_seq"), F.col("op").alias("info_op"), F.col("ts_ms").alias("info_tm_ms"),
        row_image().alias("info"), F.col("et").alias("o_et"))
    o = o.withColumn("info_order_id", F.col("info")["id"])
    j = c.join(o, (F.col("order_id") == F.col("info_order_id")) & _within("c_et", "o_et", COMMENT_WINDOW_MS))
    j = lookup(j.drop("c_et", "o_et", "info_order_id"), dictionary(dims), "appraise", "dic_name", "left")
    return j.select("seq", "info_seq", "ts_ms", "db", "table", "server_id", "appraise", "commentTxt", "op",
                    "nick_name", "create_time", "user_id", "sku_id", "id", "spu_id", "order_id",
                    F.coalesce("dic_name", F.lit(UNKNOWN_NAME)).alias("dic_name"), "info_op", "info_tm_ms",
                    "info", F.date_format(F.timestamp_millis(F.col("ts_ms")), "yyyyMMdd").alias("ds"))


def run_comment_order_topic(changes: DataFrame, dims: DataFrame, output: str, checkpoint: str) -> None:
    writer = comment_order_stream(changes, dims).writeStream.outputMode("append").format("parquet").option(
        "path", output)
    run_until_caught_up(writer, checkpoint)
