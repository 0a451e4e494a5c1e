"""SKUs ordered together, with one order that holds most of the rows."""

from collections import Counter
from itertools import combinations

from tidemart.plans.trade_reports import sku_pairs

SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}


def test_a_hot_order_is_split(spark):
    orders = {"hot": [f"s{i:03d}" for i in range(400)]} | {f"o{i}": [f"s{i:03d}", f"s{i + 1:03d}", f"s{i:03d}"] for i in range(30)}
    lines = spark.createDataFrame([(o, s) for o, skus in orders.items() for s in [*skus, None]], "order_id string, sku_id string")
    before = {key: spark.conf.get(key) for key in SMALL}
    try:
        for key, value in SMALL.items():
            spark.conf.set(key, value)
        pairs = sku_pairs(lines)
        got = {(r.sku_id_1, r.sku_id_2): r.orders_together for r in pairs.collect()}
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == Counter(pair for skus in orders.values() for pair in combinations(sorted(set(skus)), 2))
    assert "SortMergeJoin(skew=true)" in plan
