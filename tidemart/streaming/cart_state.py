"""The daily cart-line state table, maintained from the change stream.

Each micro-batch's cart changes become cells (value and position per
column), which are merged with the stored cells of the days the batch
touches. The merged days are published as a new version of the table (see
``versions``), so a job that is stopped at any point leaves the old version or
the new one. A batch replayed after its version is out is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.plans.trade_facts import cart_state_cells, cart_state_view, merge_cart_cells
from tidemart.operators.cdc import source_table
from tidemart.session import checkpoint_root
from tidemart.streaming.runner import run_until_caught_up
from tidemart.streaming.versions import VersionedTable


def cells_table(spark: SparkSession, table: str) -> VersionedTable:
    return VersionedTable(spark, table, "ds")


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int) -> None:
    target = cells_table(spark, table)
    if target.version() >= batch_id:
        return
    events = batch.filter((source_table() == "cart_info") & F.col("op").isin("c", "u", "r")
                          & F.col("after")["id"].isNotNull())
    cells = cart_state_cells(events)
    days = [r.ds for r in cells.select("ds").distinct().collect()]
    stored = target.read(days)
    merged = merge_cart_cells(cells if stored is None else stored.unionByName(cells)).checkpoint(eager=True)
    target.publish(merged, batch_id, days)


def run_cart_state(spark: SparkSession, changes: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain the table at ``table`` from the change stream ``changes``."""
    checkpoint_root(spark)
    writer = changes.writeStream.foreachBatch(lambda df, batch_id: merge_batch(spark, table, df, batch_id))
    run_until_caught_up(writer, checkpoint)


def read_cart_state(spark: SparkSession, table: str) -> DataFrame:
    """The published table."""
    return cart_state_view(cells_table(spark, table).read())
