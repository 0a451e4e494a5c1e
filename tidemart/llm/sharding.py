"""Contiguous shards of near-equal bytes, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.rows import stored

ROW_OVERHEAD = 16


def shard_by_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shards: int = 40) -> DataFrame:
    """Cut the table, in id order, into ``shards`` runs of rows with near-equal total size.

    A row's size is its text in UTF-8 bytes (null: none) plus ``ROW_OVERHEAD``. Rows are
    range-partitioned by id; partition totals give each partition its offset in the whole
    table, a running sum inside each partition gives each row's, and the row whose middle
    byte passes a multiple of total/shards opens the next shard. No shard therefore differs
    from the target by more than one row's size.

    Rows with equal or null ids are ordered by text checksum, size and position, so a
    repeated id can be spread over partitions. An empty table gives an empty result; with
    fewer rows than shards some shards stay empty. Other columns of ``docs`` are ignored.

    Returns ``id_column, size, text_crc32, shard, slot``; slots count from 0 in each shard.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    narrow = stored(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("position")), "shard-sizes")
    order = ["id", "text_crc32", "size", "position"]
    ranged = stored(narrow.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard-ranges")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                       F.sum("bytes").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("bytes_before") + F.sum("size").over(inside)
    placed = stored(
        # one row for each partition of the range shuffle, so small enough to send everywhere
        ranged.join(F.broadcast(offsets), "part")
        .withColumn("rank", F.col("rows_before") + F.count("*").over(inside) - 1)
        .withColumn("middle", 2 * end - F.col("size"))
        .select("id", "size", "text_crc32", "rank",
                F.expr(f"cast(least({shards - 1}, (middle * {shards}) div (2 * total)) as int)").alias("shard")),
        "shard-places")
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))
