"""Dimension jobs: maintain the dimension tables and read them back.

The dimension tables are driven by the ``table_process_dim`` rules: each rule
names the source table, sink table, kept columns and row key. The final tables
are the fold of every shop change of the source table under the current rule
(a rule change rebuilds its table from the whole change log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.operators.dims import maintain_dimensions, routed_dim_events, row_periods
from tidemart.operators.rules import current_dim_rules
from tidemart.session import use_warehouse_clock
from tidemart.sources.tables import read_config_changes, read_shop_changes

SCAN_ROWS = 10


def final_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Every maintained dimension row: ``sink_table, row_key, cells``."""
    use_warehouse_clock(spark)
    return maintain_dimensions(read_shop_changes(spark, folder), read_config_changes(spark, folder))


def dim_maintain(spark: SparkSession, folder: str) -> DataFrame:
    """Current dimension tables, one row per (sink table, row key)."""
    return final_dimensions(spark, folder)


def dim_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every table of a current, accepted dimension rule (0 when empty)."""
    use_warehouse_clock(spark)
    rules = current_dim_rules(read_config_changes(spark, folder)).filter("accepted")
    tables = rules.select("sink_table").distinct()
    counts = final_dimensions(spark, folder).groupBy("sink_table").agg(F.count("*").alias("row_count"))
    return (tables.join(counts, "sink_table", "left")
            .select("sink_table", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count")))


def dim_scan_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of each dimension table in row-key order (code-point order).

    ``row_number() <= n`` lets the planner cut each partition to its local top
    rows before the shuffle, so a large table never lands in one task whole.
    """
    dims = final_dimensions(spark, folder)
    w = Window.partitionBy("sink_table").orderBy("row_key")
    return (dims.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= SCAN_ROWS)
            .select("sink_table", F.col("rank").cast("int").alias("rank"), "row_key", "cells"))


def dim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity periods of every dimension row under the current rules, to enrich facts with the values of their time."""
    use_warehouse_clock(spark)
    rules = current_dim_rules(read_config_changes(spark, folder))
    columns = [r.column for r in rules.filter("accepted").select(F.explode("columns").alias("column")).distinct().collect()]
    return row_periods(routed_dim_events(read_shop_changes(spark, folder), rules), columns)
