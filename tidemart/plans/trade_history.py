"""Trade facts in the light of their own time: names, prices and channels as they were at the order, and what became of the money."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.times import ms_date
from tidemart.functions.values import MONEY, is_blank, money, zero_if_null
from tidemart.operators.as_of import as_of_join, refine
from tidemart.operators.logs import page_rows
from tidemart.plans.app_records import records_of
from tidemart.plans.change_log import shop_table_rows
from tidemart.plans.dimensions import dim_history
from tidemart.plans.trade_facts import (ORDER_CANCELLED, ORDER_REFUND_REQUESTED, ORDER_REFUNDED, ORDER_UNPAID, PAID, order_lines,
                                        trade_changes_of)
from tidemart.sources.stores import stored

ORDER_PAID, ORDER_FINISHED = "1002", "1004"


def table_periods(history: DataFrame, sink_table: str, key: str, columns: dict[str, str]) -> DataFrame:
    """The periods of one dimension table: the key renamed and chosen cells as columns."""
    return history.filter(F.col("sink_table") == sink_table).select(
        F.col("row_key").alias(key), "valid_from", "valid_to", *[F.col("cells")[cell].alias(name) for name, cell in columns.items()])


def sku_periods(history: DataFrame) -> DataFrame:
    """Periods in which a SKU, its SPU, trademark and three category levels all stayed the same."""
    periods = table_periods(history, "dim_sku_info", "sku_id", {
        "sku_name": "sku_name", "price": "price", "spu_id": "spu_id", "trademark_id": "tm_id", "category3_id": "category3_id"})
    for table, key, columns in (("dim_spu_info", "spu_id", {"spu_name": "spu_name"}),
                                ("dim_base_trademark", "trademark_id", {"trademark_name": "tm_name"}),
                                ("dim_base_category3", "category3_id", {"category3_name": "name", "category2_id": "category2_id"}),
                                ("dim_base_category2", "category2_id", {"category2_name": "name", "category1_id": "category1_id"}),
                                ("dim_base_category1", "category1_id", {"category1_name": "name"})):
        periods = refine(periods, table_periods(history, table, key, columns), key)
    return periods.withColumn("price", money(F.col("price")))


def order_lines_as_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with the product, brand, category and province names and the price at its change time.

    What wasn't in the catalog at that time is null, with all that depends on it. Later changes
    of the catalog never change a line.
    """
    history = stored(dim_history(spark, folder), "dimension-history")
    lines = stored(order_lines(trade_changes_of(spark, folder)).select("id", "ts_ms", "sku_id", "province_id"), "order-lines")
    named = as_of_join(lines, stored(sku_periods(history), "sku-periods"), "sku_id", "ts_ms")
    provinces = table_periods(history, "dim_base_province", "province_id", {"province_name": "name"})
    return as_of_join(named, provinces, "province_id", "ts_ms").select(
        "id", "ts_ms", "sku_id", "sku_name", "price", "spu_id", "spu_name", "trademark_id", "trademark_name", "category3_id",
        "category3_name", "category2_id", "category2_name", "category1_id", "category1_name", "province_id", "province_name")


def channel_order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and channel: orders, buyers and revenue, by the channel that each buyer last used before ordering.

    A page holds as its user's latest until the next one, so this is a lookup as of the order's time.
    """
    lines = order_lines(trade_changes_of(spark, folder))
    orders = stored(lines.groupBy("order_id").agg(
        F.min("ts_ms").alias("ts_ms"), F.max("user_id").alias("user_id"),
        F.sum(zero_if_null(F.col("split_total_amount"), MONEY)).alias("amount")), "orders")
    common = F.col("common")
    pages = page_rows(records_of(spark, folder)).filter(F.col("ts").isNotNull() & ~is_blank(common["uid"]))
    channels = pages.groupBy(common["uid"].alias("user_id"), F.col("ts").alias("valid_from")).agg(
        F.max_by(F.struct(common["ch"].alias("ch")), "seq")["ch"].alias("ch")).withColumn("valid_to", F.lit(None).cast("long"))
    found = as_of_join(orders, channels, "user_id", "ts_ms")
    buyers = found.groupBy(ms_date(F.col("ts_ms")).alias("cur_date"), "ch", "user_id").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    return buyers.groupBy("cur_date", "ch").agg(
        F.sum("orders").alias("order_count"), F.count("user_id").alias("buyer_count"), F.sum("amount").cast("decimal(26,2)").alias("order_amount"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with what it should have cost, what was paid and paid back, and all that doesn't fit."""
    cell = F.col("cells")
    rows = shop_table_rows(spark, folder, ["order_info", "payment_info", "refund_payment"])
    is_order = F.col("table_name") == "order_info"
    amount = zero_if_null(money(cell["total_amount"]), MONEY)
    paid = (F.col("table_name") == "payment_info") & (cell["payment_status"] == PAID)
    refunded = (F.col("table_name") == "refund_payment") & (cell["refund_status"] == PAID)
    totals = rows.groupBy(F.when(is_order, F.col("row_key")).otherwise(cell["order_id"]).alias("order_id")).agg(
        F.max(F.when(is_order, cell["order_status"])).alias("order_status"), F.max(F.when(is_order, money(cell["total_amount"]))).alias("order_amount"),
        F.coalesce(F.sum(F.when(paid, amount)), F.lit(0)).cast("decimal(26,2)").alias("paid_amount"),
        F.coalesce(F.sum(F.when(refunded, amount)), F.lit(0)).cast("decimal(26,2)").alias("refunded_amount"),
        F.max(is_order).alias("known"))
    status, paid, refunded = F.col("order_status"), F.col("paid_amount"), F.col("refunded_amount")
    checks = {"no_order": ~F.col("known"), "amount_differs": (paid != 0) & (paid != F.col("order_amount")),
              "paid_but_open": (status == ORDER_UNPAID) & (paid > 0),
              "not_paid": status.isin(ORDER_PAID, ORDER_FINISHED, ORDER_REFUND_REQUESTED, ORDER_REFUNDED) & (paid == 0),
              "cancelled_not_refunded": (status == ORDER_CANCELLED) & (paid > refunded), "refund_too_high": refunded > paid}
    issues = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in checks.items()]))
    return totals.select("order_id", "order_status", "order_amount", "paid_amount", "refunded_amount", issues.alias("issues"))
