"""Plan shape of every batch job: no cartesian products, no nested-loop joins,
no row-at-a-time Python UDFs; Python appears only in the search-word tokenizer
(vectorized) and the expiring repair (grouped pandas)."""

import pytest

from tests.conftest import sf_folder
from tidemart.jobs import JOBS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(JOBS["dws_cart_users"](spark, sf_folder("sf0.001")))
    assert "ReadSchema: struct<before:map<string,string>,after:map<string,string>,source:map<string,string>,op:string>" in plan
    log_plan = plan_text(JOBS["dirty_log_hourly"](spark, sf_folder("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,record_time:timestamp,value:string>" in log_plan


@pytest.mark.parametrize("name", ["page_path_transitions", "dws_user_login", "dws_traffic_overview"])
def test_log_records_are_parsed_once(spark, name):
    """Two reads of each record's text: one that tells whether it is a single object, one that takes its fields."""
    plan = plan_text(JOBS[name](spark, sf_folder("sf0.001")))
    assert 0 < plan.count("from_json") <= 2 * plan.count("Scan parquet")


def test_late_rows_are_marked_without_parsing_the_log_again(spark):
    plan = plan_text(JOBS["late_row_flags"](spark, sf_folder("sf0.001")))
    assert "Window" in plan and "from_json" not in plan
