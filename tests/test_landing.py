"""Logs landed in partitions, by table or by kind of record, give the same results and prune the scan."""

import os

import pytest

from tests.compare import rows_of_spark
from tests.conftest import sf_folder
from tidemart.jobs import JOBS
from tidemart.sources.sinks import land_changes_by_table
from tidemart.sources.tables import read_trade_changes


def folder_without(flat, landed, table):
    """A folder with links to all tables of ``flat`` but one."""
    landed.mkdir()
    for name in os.listdir(flat):
        if name.endswith(".parquet") and name != table:
            os.symlink(os.path.join(flat, name), landed / name)


def test_partitioned_change_log(spark, tmp_path):
    flat, landed = sf_folder("sf0.01"), tmp_path / "landed"
    folder_without(flat, landed, "trade_changes.parquet")
    land_changes_by_table(read_trade_changes(spark, flat).drop("table_name"), str(landed / "trade_changes.parquet"))
    for job in ["dwd_order_detail", "dwd_payment_success", "cart_state", "order_status_transitions",
                "dws_province_orders", "ods_ingest"]:
        assert rows_of_spark(JOBS[job](spark, str(landed))) == rows_of_spark(JOBS[job](spark, flat)), job
    plan = JOBS["dwd_order_detail"](spark, str(landed))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(table_name" in plan and "order_detail_coupon" in plan
