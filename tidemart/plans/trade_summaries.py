"""Windowed trade summaries over the fact tables.

Summaries aggregate first and enrich after: the dimension lookups join the
(much smaller) window results, not the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.times import day_number, window_labels, window_start_ms
from tidemart.functions.values import zero_if_null
from tidemart.operators.dims import dim_columns
from tidemart.session import checkpoint_root
from tidemart.plans.trade_facts import dimensions_of, trade_changes_of, cart_additions, order_lines

CART_WINDOW_MS = 2_000
PROVINCE_WINDOW_MS = 4_000
SKU_WINDOW_MS = 10_000


SKU_TABLES = ["dim_sku_info", "dim_spu_info", "dim_base_trademark", "dim_base_category3", "dim_base_category2",
              "dim_base_category1"]


def province_names(dims: DataFrame) -> DataFrame:
    return dim_columns(dims, "dim_base_province", "province_id", {"province_name": "name"})


def sku_dimension(dims: DataFrame) -> DataFrame:
    """The SKU dimension flattened with SPU, trademark and the three category levels.

    Missing rows or cells leave the dependent columns null (left joins). The change log is
    folded once for all six tables; the checkpoint holds catalog rows only.
    """
    checkpoint_root(dims.sparkSession)
    dims = dims.filter(F.col("sink_table").isin(SKU_TABLES)).checkpoint()
    sku = dim_columns(dims, "dim_sku_info", "sku_id", {
        "sku_name": "sku_name", "spu_id": "spu_id", "trademark_id": "tm_id", "category3_id": "category3_id"})
    spu = dim_columns(dims, "dim_spu_info", "spu_id", {"spu_name": "spu_name"})
    tm = dim_columns(dims, "dim_base_trademark", "trademark_id", {"trademark_name": "tm_name"})
    c3 = dim_columns(dims, "dim_base_category3", "category3_id",
                     {"category3_name": "name", "category2_id": "category2_id"})
    c2 = dim_columns(dims, "dim_base_category2", "category2_id",
                     {"category2_name": "name", "category1_id": "category1_id"})
    c1 = dim_columns(dims, "dim_base_category1", "category1_id", {"category1_name": "name"})
    return (sku.join(spu, "spu_id", "left").join(tm, "trademark_id", "left").join(c3, "category3_id", "left")
            .join(c2, "category2_id", "left").join(c1, "category1_id", "left"))


def cart_users(additions: DataFrame, size_ms: int = CART_WINDOW_MS) -> DataFrame:
    """Per window, users making their first cart addition of the day."""
    adds = additions.filter(F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull())
    firsts = (adds.groupBy("user_id", day_number(F.col("ts_ms")).alias("day"))
              .agg(F.min("ts_ms").alias("ts_ms")))
    agg = firsts.groupBy(window_start_ms(F.col("ts_ms"), size_ms).alias("w")).agg(
        F.count("*").alias("cart_add_uu_ct"))
    return agg.select(*window_labels(F.col("w"), size_ms), "cart_add_uu_ct")


def province_orders(lines: DataFrame, dims: DataFrame, size_ms: int = PROVINCE_WINDOW_MS) -> DataFrame:
    """Per window and province: distinct orders and summed line totals, with the province name.

    Distinct orders are counted in two steps (group by order first) instead of
    a distinct aggregate.
    """
    money = zero_if_null(F.col("split_total_amount"), "decimal(16,2)")
    per_order = (lines.groupBy(window_start_ms(F.col("ts_ms"), size_ms).alias("w"), "province_id", "order_id")
                 .agg(F.sum(money).alias("amount")))
    agg = per_order.groupBy("w", "province_id").agg(
        F.count("*").alias("order_count"), F.sum("amount").cast("decimal(26,2)").alias("order_amount"))
    named = agg.join(province_names(dims), "province_id", "left")
    return named.select(*window_labels(F.col("w"), size_ms), "province_id",
                        F.coalesce("province_name", F.lit("")).alias("province_name"),
                        "order_count", "order_amount")


SKU_ORDER_COLUMNS = ["trademark_id", "trademark_name", "category1_id", "category1_name", "category2_id",
                     "category2_name", "category3_id", "category3_name", "sku_id", "sku_name", "spu_id",
                     "spu_name", "original_amount", "activity_reduce_amount", "coupon_reduce_amount",
                     "order_amount"]


def sku_orders(lines: DataFrame, dims: DataFrame, window_start, size_ms: int = SKU_WINDOW_MS) -> DataFrame:
    """Per window and SKU: summed original, activity, coupon and total amounts, enriched."""
    agg = lines.groupBy(window_start.alias("w"), "sku_id").agg(
        F.sum(zero_if_null(F.col("split_original_amount"), "decimal(33,4)")).alias("original_amount"),
        F.sum(zero_if_null(F.col("split_activity_amount"), "decimal(16,2)")).alias("activity_reduce_amount"),
        F.sum(zero_if_null(F.col("split_coupon_amount"), "decimal(16,2)")).alias("coupon_reduce_amount"),
        F.sum(zero_if_null(F.col("split_total_amount"), "decimal(16,2)")).alias("order_amount"))
    enriched = agg.join(sku_dimension(dims), "sku_id", "left")
    return enriched.select(*window_labels(F.col("w"), size_ms), *SKU_ORDER_COLUMNS)


# --- jobs -----------------------------------------------------------------------------------

def dws_cart_users(spark: SparkSession, folder: str) -> DataFrame:
    """Two-second counts of users' first cart addition of the day."""
    return cart_users(cart_additions(trade_changes_of(spark, folder)))


def dws_province_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Four-second order counts and amounts by province."""
    return province_orders(order_lines(trade_changes_of(spark, folder)), dimensions_of(spark, folder))


def dws_sku_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-second order amounts per SKU (event time), enriched with SPU, trademark and categories."""
    lines = order_lines(trade_changes_of(spark, folder))
    return sku_orders(lines, dimensions_of(spark, folder), window_start_ms(F.col("ts_ms"), SKU_WINDOW_MS))


def dws_sku_orders_arrival_time(spark: SparkSession, folder: str) -> DataFrame:
    """The SKU summary windowed by the wall clock of the running job.

    A batch run processes every line at one instant, so all lines share the
    window of that instant. On the order-line stream, ``line_summaries.read_sku_orders_by_arrival``
    goes by the stamp of each line's micro-batch.
    """
    lines = order_lines(trade_changes_of(spark, folder))
    now_ms = F.unix_millis(F.current_timestamp())
    return sku_orders(lines, dimensions_of(spark, folder), window_start_ms(now_ms, SKU_WINDOW_MS))
