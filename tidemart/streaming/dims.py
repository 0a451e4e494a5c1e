"""Dimension maintenance on the change streams.

Each micro-batch:

1. stores its shop and rule events (by batch id, so a replay rewrites them);
2. reads the rules as they stand before and after the batch — rule changes
   apply before the batch's data;
3. rebuilds from the stored change log every table whose rule is new or
   changed (columns, row key, sink or acceptance);
4. merges the batch's events into the stored cell versions of the other
   tables (the fold is associative, so this equals a fold of everything);
5. publishes the touched tables' cell versions as a new version of the whole
   (see ``versions``), without the tables whose rule is gone. A job that is
   stopped at any point leaves the old version or the new one.

The published tables are the final rows of the current, accepted rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.cdc import source_table
from tidemart.operators.dims import cell_versions, final_rows, merge_cell_versions, routed_dim_events
from tidemart.operators.rules import DIM_RULE_TABLE, current_dim_rules
from tidemart.streaming.runner import run_until_caught_up
from tidemart.streaming.state import BatchState
from tidemart.streaming.versions import VersionedTable

RULE_FIELDS = ["sink_table", "sink_columns", "sink_row_key", "accepted"]


def cells_table(spark: SparkSession, table: str) -> VersionedTable:
    return VersionedTable(spark, table, "sink_table")


def _changed_rules(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Source tables whose rule appeared, disappeared or changed."""
    a = after.select("source_table", F.struct(*RULE_FIELDS).alias("now"))
    if before is None:
        return a.select("source_table")
    b = before.select("source_table", F.struct(*RULE_FIELDS).alias("was"))
    j = a.join(b, "source_table", "full")
    return j.filter(~F.col("now").eqNullSafe(F.col("was"))).select("source_table")


def maintain_batch(spark: SparkSession, state: BatchState, table: str, batch: DataFrame, batch_id: int) -> None:
    target = cells_table(spark, table)
    if target.version() >= batch_id:
        return
    batch = batch.checkpoint(eager=True)
    is_rule = source_table() == F.lit(DIM_RULE_TABLE)
    state.write("rule_events", batch.filter(is_rule), batch_id)
    state.write("shop_events", batch.filter(~is_rule), batch_id)
    old_rule_events = state.read("rule_events", batch_id)
    rules_before = current_dim_rules(old_rule_events) if old_rule_events is not None else None
    all_rules = state.read("rule_events", batch_id + 1)
    rules_now = current_dim_rules(all_rules)
    changed = [r.source_table for r in _changed_rules(rules_before, rules_now).collect()]
    shop_all = state.read("shop_events", batch_id + 1)
    rebuilt = None
    if changed:
        rebuild_events = shop_all.filter(source_table().isin(changed))
        rebuilt = cell_versions(routed_dim_events(rebuild_events, rules_now.filter(F.col("source_table").isin(changed))))
    steady_rules = rules_now.filter(~F.col("source_table").isin(changed)) if changed else rules_now
    fresh = cell_versions(routed_dim_events(batch.filter(~is_rule), steady_rules))
    touched = [r.sink_table for r in fresh.select("sink_table").distinct().collect()]
    stored = target.read(touched)
    merged = fresh if stored is None else merge_cell_versions(fresh.unionByName(stored))
    rebuilt_tables = []
    if rebuilt is not None:
        rebuilt_tables = [r.sink_table for r in rules_now.filter(F.col("source_table").isin(changed)).collect()]
        merged = merged.filter(~F.col("sink_table").isin(rebuilt_tables)).unionByName(rebuilt)
    ruled = {r.sink_table for r in rules_now.filter("accepted").collect()}
    gone = [t for t in target.parts() if t not in ruled]
    target.publish(merged.checkpoint(eager=True), batch_id, touched + rebuilt_tables, gone)


def run_dimensions(spark: SparkSession, changes: DataFrame, table: str, state_root: str, checkpoint: str) -> None:
    """``changes``: the union of the shop change streams and the rule change stream."""
    state = BatchState(spark, state_root)
    writer = changes.writeStream.foreachBatch(lambda df, bid: maintain_batch(spark, state, table, df, bid))
    run_until_caught_up(writer, checkpoint)


def read_dimensions(spark: SparkSession, table: str, state_root: str) -> DataFrame:
    """The published tables: final rows of the current, accepted rules."""
    state = BatchState(spark, state_root)
    rules = current_dim_rules(state.read("rule_events", 1 << 62)).filter("accepted").select("sink_table")
    cells = cells_table(spark, table).read()
    return final_rows(cells.join(rules.distinct(), "sink_table", "left_semi"))
