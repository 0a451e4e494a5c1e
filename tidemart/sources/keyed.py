"""Dimension tables stored for reads by key.

The maintained dimensions are a fold of the whole change log. Stored once, in key order, they
answer a lookup of a few keys from a few pages: Parquet keeps the smallest and largest key of each
page, and Bloom filters tell which row groups lack a key. Functions that take dimensions as
``sink_table, row_key, cells`` also take the stored ones.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_ROWS = 1_000
# Spark hands longer lists of values to the Parquet reader as one range from the smallest to the largest.
LISTED_KEYS = 10


def store_dimensions(dims: DataFrame, path: str) -> None:
    """Write ``sink_table, row_key, cells`` in key order, in a folder for each table. ``path`` must not exist yet."""
    (dims.orderBy("sink_table", "row_key").write.partitionBy("sink_table")
     .option("parquet.bloom.filter.enabled#row_key", "true").option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path))


def stored_dimensions(spark: SparkSession, path: str) -> DataFrame:
    """All stored dimension rows: ``sink_table, row_key, cells``."""
    return spark.read.schema("row_key string, cells map<string,string>, sink_table string").parquet(path).select(
        "sink_table", "row_key", "cells")


def rows_by_keys(spark: SparkSession, path: str, sink_table: str, keys: list[str]) -> DataFrame:
    """The rows ``row_key, cells`` of one table with the given keys; keys that it lacks, and null ones, give nothing.

    The keys become part of the query. For keys that are themselves a table, join ``stored_dimensions``.
    """
    wanted = sorted({key for key in keys if key is not None})
    parts = [F.col("row_key").isin(wanted[i:i + LISTED_KEYS]) for i in range(0, len(wanted), LISTED_KEYS)]
    table = stored_dimensions(spark, path).filter(F.col("sink_table") == sink_table)
    return table.filter(reduce(or_, parts, F.lit(False))).select("row_key", "cells")
