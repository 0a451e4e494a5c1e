"""Lookups of the values that held at a fact's own time, against a search through all periods."""

import random
from decimal import Decimal, InvalidOperation

import pytest

from tests.conftest import sf_folder
from tidemart.operators.as_of import as_of_join, refine
from tidemart.plans.dimensions import dim_history
from tidemart.plans.trade_facts import dwd_order_detail
from tidemart.plans.trade_history import order_lines_as_sold


def random_periods(rng, keys, refs):
    """Periods of some keys, with gaps; (key, from, to, value, ref)."""
    rows = []
    for key in keys:
        times = sorted(rng.sample(range(100), rng.choice([2, 4, 8])))
        for start, end in zip(times, times[1:] + [None]):
            if rng.random() < 0.7:
                rows.append((key, start, end, f"{key}@{start}", rng.choice(refs)))
    return rows


def holding(rows, key, time):
    return next((r for r in rows if r[0] == key and key is not None and time is not None and r[1] <= time and (r[2] is None or time < r[2])), None)


@pytest.mark.parametrize("most_rows", [10, 1 << 20])
def test_chained_lookup(spark, most_rows):
    """A fact's row and the row it refers to, both at the fact's time; one key holds most facts."""
    rng = random.Random(2)
    products, brands = random_periods(rng, "abcd", ["x", "y", "z", None]), random_periods(rng, "xy", [None])
    facts = [(i, rng.choice(["a"] * 8 + ["b", "c", "d", "e", None]), rng.choice([*range(-1, 101), None])) for i in range(400)]
    facts += [facts[0], facts[0]]
    expected = []
    for fact in facts:
        product = holding(products, *fact[1:]) or (None,) * 5
        brand = holding(brands, product[4], fact[2]) or (None,) * 5
        expected.append((*fact, product[3], product[4], brand[3]))
    schema = "valid_from long, valid_to long"
    p = spark.createDataFrame(products, f"sku string, {schema}, name string, brand string")
    b = spark.createDataFrame([r[:4] for r in brands], f"brand string, {schema}, brand_name string")
    f = spark.createDataFrame(facts, "id int, sku string, at long")
    found = as_of_join(f, refine(p, b, "brand"), "sku", "at", most_rows)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert as_of_join(f.limit(0), p, "sku", "at").collect() == []
    assert {r.name for r in as_of_join(f, p.limit(0), "sku", "at").collect()} == {None}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_lines_as_sold(spark, sf):
    folder = sf_folder(sf)
    periods = {}
    for r in dim_history(spark, folder).collect():
        periods.setdefault((r.sink_table, r.row_key), []).append(r)

    def cells(table, key, time):
        return next((r.cells for r in periods.get((table, key), []) if r.valid_from <= time and (r.valid_to is None or time < r.valid_to)), {})

    expected = []
    for line in dwd_order_detail(spark, folder).collect():
        at = line.ts_ms
        sku = cells("dim_sku_info", line.sku_id, at)
        c3 = cells("dim_base_category3", sku.get("category3_id"), at)
        c2 = cells("dim_base_category2", c3.get("category2_id"), at)
        try:
            price = Decimal(sku["price"]).quantize(Decimal("0.01")) if "price" in sku else None
        except InvalidOperation:
            price = None
        expected.append((line.id, at, line.sku_id, sku.get("sku_name"), price, sku.get("spu_id"),
                         cells("dim_spu_info", sku.get("spu_id"), at).get("spu_name"), sku.get("tm_id"),
                         cells("dim_base_trademark", sku.get("tm_id"), at).get("tm_name"), sku.get("category3_id"), c3.get("name"),
                         c3.get("category2_id"), c2.get("name"), c2.get("category1_id"),
                         cells("dim_base_category1", c2.get("category1_id"), at).get("name"), line.province_id,
                         cells("dim_base_province", line.province_id, at).get("name")))
    found = order_lines_as_sold(spark, folder).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert any(e[3] for e in expected) and any(e[3] is None for e in expected)
