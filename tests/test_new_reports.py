"""Smart segmentation, rolling device counts, channel attribution and daily table changes against plain counterparts."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.conftest import sf_folder
from tidemart.plans.change_log import apply_daily_changes, shop_table_daily_changes, shop_table_replica
from tidemart.plans.trade_facts import dwd_order_detail
from tidemart.plans.trade_history import channel_order_attribution
from tidemart.plans.traffic import dwd_traffic_split, rolling_active_devices


def splits(run, words):
    if not run:
        return [[]]
    return [[run[:n], *rest] for n in range(1, len(run) + 1) if n == 1 or run[:n] in words for rest in splits(run[n:], words)]


def pages_of(spark, folder):
    return dwd_traffic_split(spark, folder).filter("stream = 'page' and ts is not null").select(
        "ts", "seq", *[F.col("common")[c].alias(c) for c in ("mid", "uid", "ch")]).collect()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rolling_devices_near_exact(spark, sf):
    folder, devices = sf_folder(sf), defaultdict(set)
    for r in pages_of(spark, folder):
        if r.mid is not None:
            devices[date(1970, 1, 1) + timedelta(milliseconds=r.ts)].add(r.mid)
    found = {(r.cur_date, r.days): r.devices_estimate for r in rolling_active_devices(spark, folder).collect()}
    assert set(found) == {(str(d), n) for d in devices for n in (7, 30)}
    for day in devices:
        for days in (7, 30):
            exact = len(set().union(*(devices.get(day - timedelta(n), set()) for n in range(days))))
            assert abs(found[str(day), days] - exact) <= 0.05 * exact


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_channel_of_the_last_page(spark, sf):
    folder, pages, orders, expected = sf_folder(sf), defaultdict(list), defaultdict(list), defaultdict(lambda: [0, set(), Decimal(0)])
    for r in pages_of(spark, folder):
        pages[r.uid].append((r.ts, r.seq, r.ch))
    for r in dwd_order_detail(spark, folder).collect():
        orders[r.order_id].append(r)
    for lines in orders.values():
        at, user = min(r.ts_ms for r in lines), lines[0].user_id
        last = max((p for p in pages[user] if user and p[0] <= at), key=lambda p: p[:2], default=(0, 0, None))
        total = expected[str(date(1970, 1, 1) + timedelta(milliseconds=at)), last[2]]
        total[0] += 1
        total[1] |= {user} - {None}
        total[2] += sum(r.split_total_amount or 0 for r in lines)
    found = {(r.cur_date, r.ch): (r.order_count, r.buyer_count, r.order_amount) for r in channel_order_attribution(spark, folder).collect()}
    assert found == {k: (n, len(buyers), amount) for k, (n, buyers, amount) in expected.items()}
    assert any(ch for _, ch in found)


def test_daily_changes_rebuild_the_tables(spark):
    folder = sf_folder("sf0.01")
    assert rows_of_spark(apply_daily_changes(shop_table_daily_changes(spark, folder))) == rows_of_spark(shop_table_replica(spark, folder))
