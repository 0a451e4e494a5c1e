"""Dimension maintenance: replay shop changes into keyed dimension tables.

A dimension table is a sparse map from row key to string cells. For each
change routed to it (in database change time, then offset order):

- a delete removes the row;
- any other change sets, for each listed column, the cell to the image value
  when that value is non-null and non-empty; other cells keep their values.

The batch form computes the final state without replaying row by row: per
(table, row key, column) the latest non-empty value and its position, and per
(table, row key) the position of the last delete. A cell survives when it was
written after the last delete, a row when some put came after it. Both steps
are aggregations, so hot keys are absorbed by partial aggregation and nothing
is sorted per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.cdc import CHANGE_OPS, row_image, source_db, source_ms, source_table
from tidemart.operators.rules import current_dim_rules, keep_columns
from tidemart.sources.tables import TABLE_PARTITION

SHOP_DB = "shop"
DELETE_MARK = "\u0000delete"


def routed_dim_events(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Shop changes matched to the accepted dimension rule of their table.

    Output: ``sink_table, row_key, op, pos`` (struct of change time and seq) and
    ``cells`` (the listed, non-empty image values).
    """
    ev = changes.filter((source_db() == F.lit(SHOP_DB)) & F.col("op").isin(*CHANGE_OPS))
    # the partition column of a change log landed by table lets the rules prune the scan
    table = F.col(TABLE_PARTITION) if TABLE_PARTITION in changes.columns else source_table()
    ev = ev.select(table.alias("source_table"), "op", "seq",
                   source_ms().alias("sts"), row_image().alias("image"))
    accepted = rules.filter("accepted").select("source_table", "sink_table", "sink_row_key", "columns")
    ev = ev.join(F.broadcast(accepted), "source_table")  # one rule per shop table, whatever the data's size
    row_key = F.element_at(F.col("image"), F.col("sink_row_key"))
    ev = ev.filter(F.col("image").isNotNull() & (F.size("image") > 0)).withColumn("row_key", row_key)
    ev = ev.filter(F.col("row_key").isNotNull())
    kept = F.map_filter(keep_columns(F.col("image"), F.col("columns")),
                        lambda k, v: v.isNotNull() & (v != F.lit("")))
    return ev.select("sink_table", "row_key", "op", F.struct("sts", "seq").alias("pos"),
                     F.when(F.col("op") != "d", kept).alias("cells"))


def cell_versions(events: DataFrame) -> DataFrame:
    """The latest value and position per (table, row key, column), plus delete and put marks.

    Merging the cell versions of two sets of events with this same function
    gives the cell versions of their union, so a stream can fold batch by batch.
    """
    cell_rows = events.filter(F.col("op") != "d").select(
        "sink_table", "row_key", "pos", F.explode("cells").alias("column", "value"))
    marks = events.select(
        "sink_table", "row_key", "pos",
        F.when(F.col("op") == "d", F.lit(DELETE_MARK)).otherwise(F.lit("")).alias("column"),
        F.lit(None).cast("string").alias("value"))
    return merge_cell_versions(cell_rows.unionByName(marks))


def merge_cell_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("sink_table", "row_key", "column").agg(
        F.max_by("value", "pos").alias("value"), F.max("pos").alias("pos"))


def final_rows(latest: DataFrame) -> DataFrame:
    """Rows ``sink_table, row_key, cells`` from cell versions: cells written after the last delete."""
    per_key = latest.groupBy("sink_table", "row_key").agg(
        F.max(F.when(F.col("column") == DELETE_MARK, F.col("pos"))).alias("deleted_at"),
        F.max(F.when(F.col("column") != DELETE_MARK, F.col("pos"))).alias("put_at"),
        F.collect_list(F.when((F.col("column") != DELETE_MARK) & (F.col("column") != ""),
                              F.struct("column", "value", "pos"))).alias("entries"))
    alive = F.col("put_at").isNotNull() & (F.col("deleted_at").isNull() | (F.col("put_at") > F.col("deleted_at")))
    live_entries = F.filter("entries", lambda e: F.col("deleted_at").isNull() | (e["pos"] > F.col("deleted_at")))
    cells = F.map_from_entries(F.array_sort(F.transform(live_entries, lambda e: F.struct(e["column"], e["value"]))))
    return per_key.filter(alive).select("sink_table", "row_key", cells.alias("cells"))


def fold_dim_events(events: DataFrame) -> DataFrame:
    """Final rows ``sink_table, row_key, cells`` from routed dimension events."""
    return final_rows(cell_versions(events))


def maintain_dimensions(shop_changes: DataFrame, config_changes: DataFrame) -> DataFrame:
    """All dimension tables of the current rules as ``sink_table, row_key, cells``."""
    rules = current_dim_rules(config_changes)
    return fold_dim_events(routed_dim_events(shop_changes, rules))


def row_periods(events: DataFrame, columns: list[str]) -> DataFrame:
    """Each row's states over time: ``sink_table, row_key, valid_from, valid_to, cells``.

    ``columns`` are the cells that any table can have. A period begins when the cells change and
    ends, exclusive, with the next change or the row's deletion; the last one has no end. The
    windows run over one row's own changes and keep running values only, so a long history is
    sorted on disk if need be, never gathered.
    """
    row = ["sink_table", "row_key"]
    by_time = Window.partitionBy(*row).orderBy("pos")
    # A delete opens a new life, which starts without cells.
    lives = events.withColumn("life", F.count_if(F.col("op") == "d").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_life = Window.partitionBy(*row, "life").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = [F.struct(F.lit(c).alias("column"), F.last(F.col("cells")[c], ignorenulls=True).over(in_life).alias("value"))
              for c in sorted(columns)]
    cells = F.filter(F.array(*latest).cast("array<struct<column:string,value:string>>"), lambda e: e["value"].isNotNull())
    states = lives.withColumn("state", F.when(F.col("op") != "d", cells))
    final = ~F.col("pos.sts").eqNullSafe(F.lead("pos.sts").over(by_time)) | F.lead("pos").over(by_time).isNull()
    states = states.withColumn("final", final).filter("final")  # of changes at one moment, the last counts
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(by_time))
    periods = states.withColumn("changed", changed).filter("changed").withColumn("valid_to", F.lead("pos.sts").over(by_time))
    return periods.filter(F.col("state").isNotNull()).select(
        *row, F.col("pos.sts").alias("valid_from"), "valid_to", F.map_from_entries("state").alias("cells"))


def dim_table(dims: DataFrame, sink_table: str) -> DataFrame:
    """One dimension table: ``row_key, cells``."""
    return dims.filter(F.col("sink_table") == F.lit(sink_table)).select("row_key", "cells")


def dim_columns(dims: DataFrame, sink_table: str, key_name: str, columns: dict[str, str]) -> DataFrame:
    """One dimension table flattened: the key renamed and chosen cells as columns."""
    t = dim_table(dims, sink_table)
    return t.select(F.col("row_key").alias(key_name),
                    *[F.col("cells")[cell].alias(name) for name, cell in columns.items()])
