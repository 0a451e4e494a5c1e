"""Row histories, sensitive words, search conversion, validation and profiles on small built rows."""

import datetime as dt
import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.conftest import sf_folder
from tidemart.jobs import JOBS, main
from tidemart.operators.dims import row_periods
from tidemart.plans.change_log import current_rows, row_log, routed_by_check
from tidemart.plans.profiles import behavior_tags, clean_profiles, latest_measures
from tidemart.sources.tables import CHANGE_SCHEMA, PROFILE_SCHEMA


def test_periods_of_a_row(spark):
    events = [("c", 10, 1, {"id": "1", "name": "a"}), ("u", 20, 2, {"id": "1", "name": "a"}),  # nothing changed
              ("u", 30, 4, {"name": "c"}), ("u", 30, 3, {"name": "b"}),  # one moment: the later offset counts
              ("d", 40, 5, None), ("d", 41, 6, None), ("c", 50, 7, {"id": "1"})]  # created again without its name
    df = spark.createDataFrame([("t", "1", op, (at, seq), cells) for op, at, seq, cells in events],
                               "sink_table string, row_key string, op string, pos struct<sts:bigint,seq:bigint>, cells map<string,string>")
    rows = [(r.valid_from, r.valid_to, r.cells) for r in row_periods(df, ["id", "name"]).orderBy("valid_from").collect()]
    assert rows == [(10, 30, {"id": "1", "name": "a"}), (30, 40, {"id": "1", "name": "c"}), (50, None, {"id": "1"})]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_open_periods_are_the_current_dimensions(spark, sf):
    history = JOBS["dim_history"](spark, sf_folder(sf)).cache()
    current = JOBS["dim_maintain"](spark, sf_folder(sf))
    assert rows_of_spark(history.filter("valid_to is null").select(current.columns)) == rows_of_spark(current)
    assert history.filter("valid_to <= valid_from").count() == 0


def _page(ts, sid, **page):
    return json.dumps({"common": {"mid": "m", "sid": sid, "uid": "7", "os": "iOS 17"}, "page": page, "ts": ts})


def _change(seq, op, at, before=None, after=None, table="sku_info", db="shop"):
    return seq, before, after, {"db": db, "table": table, "ts_ms": str(at)}, op, at


def test_rows_behind_a_log_read_twice(spark):
    events = spark.createDataFrame([
        _change(1, "c", 1, after={"id": "1", "n": "a", "m": "x"}), _change(2, "u", 3, after={"id": "1", "n": "", "m": None}),
        _change(3, "c", 1, after={"id": "2"}), _change(4, "d", 2, before={"id": "2"}), _change(5, "c", 9, after={"id": ""}),
        _change(6, "c", 9, after={"id": "3"}, db="other"), _change(7, "r", 1, after={"dic_code": "11"}, table="base_dic")], CHANGE_SCHEMA)
    log = row_log(events)
    expected = rows_of_spark(current_rows(log))
    assert expected == [("base_dic", "11", (("dic_code", "11"),)), ("sku_info", "1", (("id", "1"), ("m", None), ("n", "")))]
    assert rows_of_spark(current_rows(log.union(log))) == expected


def test_invalid_events_are_set_aside_or_fail_the_job(spark, tmp_path):
    events = spark.createDataFrame([_change(1, "c", 1, after={"id": "1"}), _change(2, "t", 1)], CHANGE_SCHEMA)
    routed = {r.seq: (r.destination, r.reason) for r in routed_by_check(events).collect()}
    assert routed == {1: ("clean", None), 2: ("quarantine", "bad_op")}
    with pytest.raises(SparkRuntimeException, match="invalid change event 2: bad_op"):
        routed_by_check(events, strict=True).collect()
    main(["validated_changes", sf_folder("sf0.001"), f"{tmp_path}/out"])
    assert {p.name for p in (tmp_path / "out").glob("dest*")} == {"destination=clean", "destination=quarantine"}


def test_profiles_without_outliers(spark):
    day = dt.date
    forms = spark.createDataFrame([
        (1, "a", 1990, "F", 165.0, 60.0, None), (2, "a", 1991, "F", 1.7, 9999.0, None), (3, "b", 88, "", -1.0, 0.0, day(2031, 1, 1)),
        (4, "c", None, None, None, None, day(1980, 2, 3))], PROFILE_SCHEMA.replace("decimal(6,2)", "double"))
    forms = forms.select(*[F.col(c).cast("decimal(6,2)").alias(c) if c in ("height", "weight") else F.col(c) for c in forms.columns])
    registered = spark.createDataFrame([("b", "1970-05-06", "M"), ("d", "nonsense", None)],
                                       "user_id string, registered_birthday string, registered_gender string")
    rows = rows_of_spark(clean_profiles(forms, registered, F.lit(day(2025, 3, 24))))
    assert rows == [("a", 1991, "F", "1.7E+2", None, None), ("b", 1970, "M", None, None, "1970-05-06"),
                    ("c", 1980, None, None, None, "1980-02-03"), ("d", None, None, None, None, None)]


def test_latest_plausible_reading_and_highest_tag(spark):
    readings = spark.sql("select 1L seq, 'a' user_id, 'watch' device_type, timestamp'2025-03-03' sync_time, 170.00BD height, 60.00BD weight "
                         "union all select 2L, 'a', 'scale', timestamp'2025-03-04', null, 61.00BD "
                         "union all select 3L, 'a', 'scale', timestamp'2025-03-05', 0.00BD, 9999.00BD union all select 4L, null, 'x', now(), 1BD, 1BD")
    assert rows_of_spark(latest_measures(readings)) == [("a", "1.7E+2", "61")]
    weights = spark.sql("select '1' category_id, 0.5 age_18_24, 0.1 age_25_29, 0.1 age_30_34, null age_35_39, 0.1 age_40_49, 0.1 age_50_up, "
                        "0.9 female, 0.2 male, 0.1 family union all select '2', 0.1, 0.4, 0.1, 0.1, 0.1, 0.1, 0.2, 0.9, 0.1")
    behavior = spark.createDataFrame([("a", "1"), ("a", "2"), ("a", "2"), ("b", "1"), ("c", None), ("d", "9")], "user_id string, category_id string")
    assert rows_of_spark(behavior_tags(behavior, weights)) == [("a", "25-29", "male"), ("b", "18-24", "female")]


def test_behavior_log_rows(spark, tmp_path):
    main(["dwd_user_behavior", sf_folder("sf0.001"), f"{tmp_path}/out"])
    log = spark.read.parquet(f"{tmp_path}/out")
    assert log.filter("event_date <> date(timestamp_millis(ts))").count() == 0
    assert log.groupBy("event_type", "event_id").count().filter("count > 1").count() == 0
    pages = JOBS["dwd_traffic_split"](spark, sf_folder("sf0.001")).filter("common.uid <> ''")
    counts = {r.event_type: r["count"] for r in log.groupBy("event_type").count().collect()}
    assert counts["browse"] == pages.filter("stream = 'page' and page.page_id = 'good_detail'").count()
    assert counts["cart"] == pages.filter("stream = 'action' and detail.action_id = 'cart_add'").count()
    assert counts["order"] == JOBS["dwd_order_detail"](spark, sf_folder("sf0.001")).filter("user_id <> ''").count()
