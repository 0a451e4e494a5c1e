"""Absurd values and malformed records never stop a job. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemart.functions.times import ms_date, number_ms, parse_time
from tidemart.functions.values import line_amount
from tidemart.operators.logs import parse_records, split_records
from tidemart.plans.trade_facts import cart_state_rows
from tidemart.sources.sinks import upsert_view
from tidemart.sources.tables import CHANGE_SCHEMA

NOON = dt.datetime(2025, 3, 3, 12)


def logs(spark, *values):
    rows = [(i, NOON, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, record_time timestamp, value string")


@pytest.mark.parametrize("text", ["1e25", "123456789012345678", "-999999999999999999", "9" * 30])
def test_times_out_of_range_are_null(spark, text):
    row = spark.range(1).select(number_ms(F.lit(text)).alias("a"), parse_time(F.lit(text)).alias("b"),
                                ms_date(F.lit(text).try_cast("bigint")).alias("c")).first()
    assert tuple(row) == (None, None, None)


def test_huge_quantities(spark):
    price = F.lit("2.50").cast("decimal(16,2)")
    row = spark.range(1).select(line_amount(F.lit(12345678901234567), price).alias("a"), line_amount(F.lit(2), price).alias("b")).first()
    assert row.a is None and row.b == 5
    after = {"id": "1", "sku_num": "3000000000", "is_ordered": "0"}
    cart = spark.createDataFrame([(1, None, after, {"db": "shop", "table": "cart_info", "ts_ms": "1"}, "c", 1)], CHANGE_SCHEMA)
    assert cart_state_rows(cart).first().sku_num == 0


@pytest.mark.parametrize("text", ['{"ts":1} tail', '{"ts":1}{"ts":2}', '{"ts":1},{"ts":2}', "{'ts':1}", "[1]", '"ping"', "null", "",
                                  '{"ts":1', "<html>"])
def test_anything_but_one_object_is_dirty(spark, text):
    rows = split_records(parse_records(logs(spark, text))).collect()
    assert [(r.stream, r.raw) for r in rows] == [("dirty", text)]


def test_numbers_keep_their_text(spark):
    value = ('{"common":{"mid":"a","x":10.50,"y": 1.0E3 ,"z":0.12345678901234567890123,"t":"say \\"a:1.50,\\" 2.50"},'
             '"page":{"n":7,"item":"b:1.50,c"},"actions":[{"p":2.0}],"ts":1741003200000}')
    rows = {r.stream: r for r in split_records(parse_records(logs(spark, value))).collect()}
    assert rows["page"].common == {"mid": "a", "x": "10.50", "y": "1.0E3", "z": "0.12345678901234567890123", "t": 'say "a:1.50," 2.50'}
    assert rows["page"].page == {"n": "7", "item": "b:1.50,c"}
    assert rows["action"].detail == {"p": "2.0"} and rows["page"].ts == 1741003200000


def test_long_texts_beside_exact_numbers(spark):
    trace = "at a.b(C.java:1.5)\\n" * 20_000
    rows = split_records(parse_records(logs(spark, f'{{"common":{{"mid":"a"}},"err":{{"msg":"{trace}","v":1.50}},"ts":1}}'))).collect()
    assert {r.stream for r in rows} == {"err", "page"}
    assert next(r for r in rows if r.stream == "err").detail["v"] == "1.50"


def test_upsert_view_keeps_rows_with_some_nulls(spark):
    rows = spark.createDataFrame([("a", None, 1, 1), ("b", None, None, 1), ("c", "x", 2, 1), ("c", None, None, 2)],
                                 "k string, v string, n int, seq int")
    assert sorted(tuple(r) for r in upsert_view(rows, "k", ["v", "n"], ["seq"]).collect()) == [("a", None, 1)]
