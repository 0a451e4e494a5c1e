"""Lines that arrive in several versions, on hand-worked rows."""

from decimal import Decimal

import pytest

from tests.test_operators import changes, src
from tidemart.plans.trade_facts import order_lines
from tidemart.streaming.line_summaries import counted_versions, replaced_lines, settled_lines

VERSION = ("id string, order_id string, province_id string, ts_ms bigint, capture_ms bigint, line_seq bigint, "
           "split_total_amount decimal(16,2), watermark bigint")


def versions(spark, rows):
    return spark.createDataFrame([(*r[:6], Decimal(r[6]), r[7]) for r in rows], VERSION)


def test_latest_version_within_five_seconds_counts(spark):
    rows = [("a", "o", "p", 1_000, 20_000, 1, "10", None), ("a", "o", "p", 2_000, 24_999, 2, "15", 1_000),
            ("a", "o", "p", 3_000, 25_000, 3, "99", 2_000),  # too late to count
            ("b", "o", "p", 9_000, 26_000, 4, "7", 9_999), ("c", "o", "p", 9_000, 26_000, 5, "8", 10_000),
            ("d", "o", "p", 12_000, 27_000, 6, "1", 11_000), ("d", "o", "p", 12_000, 27_500, 7, "2", 90_000)]
    got = {r.id: r.split_total_amount for r in settled_lines(versions(spark, rows)).collect()}
    assert got == {"a": 15, "b": 7, "d": 2}


def test_a_replaced_amount_is_subtracted_while_its_window_is_open(spark):
    rows = [("a", "o1", "p", 1_000, 1, 1, "10", None), ("a", "o1", "p", 5_000, 2, 2, "15", 1_000),
            ("b", "o2", "p", 5_000, 3, 3, "4", 5_000), ("b", "o2", "p", 9_000, 4, 4, "6", 8_000)]
    got = sorted((r.ts_ms, r.order_id, r.split_total_amount) for r in replaced_lines(versions(spark, rows)).collect())
    assert got == [(1_000, "o1", -10), (1_000, "o1", 10), (5_000, "o1", 15), (5_000, "o2", 4), (9_000, "o2", 6)]


def test_a_version_without_order_does_not_hide_an_earlier_one(spark):
    rows = [(1, None, {"id": "o1", "user_id": "u", "province_id": "9"}, src("order_info", 10), "c", 11),
            (2, None, {"id": "l1", "order_id": "o1", "sku_num": "2", "order_price": "3.50"}, src("order_detail", 20), "c", 21),
            (3, None, {"id": "l1", "order_id": "gone", "sku_num": "4"}, src("order_detail", 30), "c", 31)]
    got = order_lines(changes(spark, rows)).collect()
    assert [(r.id, r.order_id, r.sku_num, r.split_original_amount) for r in got] == [("l1", "o1", 2, 7)]


def test_each_line_counts_when_the_stream_first_sees_it(spark):
    rows = [("a", "o", "p", 1_000, 50, 2, "10", 70_000), ("a", "o", "p", 2_000, 90, 3, "15", 74_999),
            ("a", "o", "p", 3_000, 10, 1, "99", 75_000)]  # captured first, but seen too late
    seen = versions(spark, rows).withColumnRenamed("watermark", "arrived_ms")
    got = counted_versions(seen, ["arrived_ms", "capture_ms", "line_seq"]).collect()
    assert [(r.split_total_amount, r.first.arrived_ms) for r in got] == [(15, 70_000)]


def order(key, change, capture, seq):
    return seq, None, {"id": key, "province_id": "9"}, src("order_info", change), "c", capture


def line(key, order_key, change, capture, seq):
    return seq, None, {"id": key, "order_id": order_key, "sku_id": "s", "sku_num": "1"}, src("order_detail", change), "c", capture


# Order o1 is captured long after line a, which waits for it while line b moves the watermark on. Only c is late.
SEGMENTS = [[line("a", "o1", 1_000, 1_001, 1), line("b", "o2", 30_000, 30_001, 2), order("o2", 30_000, 30_002, 3)],
            [order("o1", 2_000, 40_000, 4)],
            [line("c", "o1", 3_000, 41_000, 5)]]


def land(spark, topic, name, rows):
    changes(spark, rows).coalesce(1).write.parquet(f"{topic}/trade_changes-{name}.parquet")
