"""Province and SKU order summaries on the order-line stream.

Order-line versions come from the line-to-order join (±10 s of change time);
activity and coupon do not change a line's province or amounts, so the
summaries only need that inner join, whose rows are emitted at once.

Each micro-batch appends its versions, stamped with the batch's start. Everything that depends
on the order of arrival is worked out on read, over all versions so far: where batches are cut,
and whether a line had to wait for an order captured after it, changes nothing.

- The watermark before a version is the largest line change time among earlier-arriving versions,
  in (capture time, offset) order of the line event.
- By SKU, a line counts once, with the latest of the versions that arrive soon after its first.
- By province, each version replaces the one before it, whose amount is subtracted.

The summaries then aggregate these lines and enrich the window results with the
current dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.times import window_start_ms
from tidemart.functions.values import integer, line_amount, money
from tidemart.operators.arrival import is_late, watermark_before
from tidemart.operators.cdc import latest_by, source_table
from tidemart.plans.trade_summaries import PROVINCE_WINDOW_MS, SKU_WINDOW_MS, province_orders, sku_orders
from tidemart.streaming.runner import run_until_caught_up
from tidemart.streaming.trade import CHANGE_DELAY, LINE_BOUND_MS, _timed, _within

ARRIVAL = ["capture_ms", "line_seq"]
SETTLE_MS = 5_000


def line_order_versions(changes: DataFrame, bound_ms: int = LINE_BOUND_MS, delay: str = CHANGE_DELAY) -> DataFrame:
    """Every version of a line that finds its order, once, with its arrival position."""
    ev = _timed(changes, delay)
    a = F.col("after")
    ins = ev.filter(F.col("op") == "c")
    lines = ins.filter((source_table() == "order_detail") & a["id"].isNotNull()).select(
        a["id"].alias("id"), a["order_id"].alias("order_id"), a["sku_id"].alias("sku_id"),
        a["sku_num"].alias("sku_num_text"), a["order_price"].alias("price_text"),
        a["split_activity_amount"].alias("act_text"), a["split_coupon_amount"].alias("coupon_text"),
        a["split_total_amount"].alias("total_text"), F.col("sts").alias("ts_ms"),
        F.col("ts_ms").alias("capture_ms"), F.col("seq").alias("line_seq"), F.col("et").alias("line_et"))
    orders = ins.filter(source_table() == "order_info").select(
        a["id"].alias("o_order_id"), a["province_id"].alias("province_id"), F.col("et").alias("o_et"))
    j = lines.join(orders, (F.col("order_id") == F.col("o_order_id")) & _within("line_et", "o_et", bound_ms))
    versions = j.drop("o_et", "o_order_id").dropDuplicatesWithinWatermark(["id", "line_seq"])
    sku_num = integer(F.col("sku_num_text"))
    return versions.select(
        "id", "order_id", "sku_id", "province_id", "ts_ms", "capture_ms", "line_seq",
        line_amount(sku_num, money(F.col("price_text"))).alias("split_original_amount"),
        money(F.col("act_text")).alias("split_activity_amount"),
        money(F.col("coupon_text")).alias("split_coupon_amount"),
        money(F.col("total_text")).alias("split_total_amount"))


def store_batch(output: str, batch: DataFrame, batch_id: int) -> None:
    """Write the batch's versions to its own folder, which the same batch replaces if it runs again."""
    batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")


def run_line_versions(changes: DataFrame, output: str, checkpoint: str) -> None:
    """Append line versions with ``arrived_ms``, when their batch started.

    The stream's ``current_timestamp`` is stored in its checkpoint before a batch runs, so a batch
    that runs again after a stop has the same stamp.
    """
    stamped = line_order_versions(changes).withColumn("arrived_ms", F.unix_millis(F.current_timestamp()))
    writer = stamped.writeStream.foreachBatch(lambda df, batch_id: store_batch(output, df, batch_id))
    run_until_caught_up(writer, checkpoint)


def read_versions(spark: SparkSession, output: str) -> DataFrame:
    """All versions so far, each with the watermark before it."""
    return watermark_before(spark.read.parquet(output).drop("batch"), "ts_ms", ARRIVAL)


def counted_versions(versions: DataFrame, order: list[str]) -> DataFrame:
    """One version per line: the latest changed of those within ``SETTLE_MS`` of the first.

    The first, and the time between two versions, go by ``order``, whose leading column is in
    milliseconds. Column ``first`` holds the first version's values of ``order``.
    """
    firsts = versions.groupBy("id").agg(F.min(F.struct(*order)).alias("first"))
    soon = versions.join(firsts, "id").filter(F.col(order[0]) < F.col("first")[order[0]] + SETTLE_MS)
    return latest_by(soon, ["id"], ["ts_ms", *ARRIVAL])


def settled_lines(versions: DataFrame, size_ms: int = SKU_WINDOW_MS) -> DataFrame:
    """The counted version of each line that isn't late.

    A line is late, and left out, if that version's window had ended when the first arrived.
    """
    counted = counted_versions(versions, [*ARRIVAL, "watermark"]).withColumn("watermark", F.col("first")["watermark"])
    return counted.filter(~is_late(F.col("ts_ms"), size_ms)).drop("first", "watermark")


def replaced_lines(versions: DataFrame, size_ms: int = PROVINCE_WINDOW_MS) -> DataFrame:
    """All versions, and for each that replaces another that one again with its amount negated.

    Either is left out if its window had ended when the new version arrived.
    """
    fields = ["order_id", "province_id", "ts_ms"]
    earlier = F.lag(F.struct(*fields, "split_total_amount")).over(Window.partitionBy("id").orderBy(*ARRIVAL))
    rows = versions.withColumn("earlier", earlier)
    retraction = F.struct(*[F.col("earlier")[c].alias(c) for c in fields],
                          F.negative(F.col("earlier")["split_total_amount"]).alias("split_total_amount"))
    both = F.array_compact(F.array(F.struct(*fields, "split_total_amount"), F.when(F.col("earlier").isNotNull(), retraction)))
    return rows.select("watermark", F.inline(both)).filter(~is_late(F.col("ts_ms"), size_ms)).drop("watermark")


def read_province_orders(spark: SparkSession, output: str, dims: DataFrame) -> DataFrame:
    return province_orders(replaced_lines(read_versions(spark, output)), dims, PROVINCE_WINDOW_MS)


def read_sku_orders(spark: SparkSession, output: str, dims: DataFrame) -> DataFrame:
    lines = settled_lines(read_versions(spark, output))
    return sku_orders(lines, dims, window_start_ms(F.col("ts_ms"), SKU_WINDOW_MS), SKU_WINDOW_MS)


def read_sku_orders_by_arrival(spark: SparkSession, output: str, dims: DataFrame) -> DataFrame:
    """SKU amounts by the time at which the stream first saw a line. No line is late, and each counts once.

    A window's amounts are final ``SETTLE_MS`` after its end.
    """
    lines = counted_versions(spark.read.parquet(output).drop("batch"), ["arrived_ms", *ARRIVAL])
    return sku_orders(lines, dims, window_start_ms(F.col("first")["arrived_ms"], SKU_WINDOW_MS), SKU_WINDOW_MS)
