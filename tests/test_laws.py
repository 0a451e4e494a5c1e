"""Jobs without SQL: brute-force tokenizer, error bounds of the estimates, exact round trips."""

import json
import unicodedata
from collections import defaultdict

import duckdb
import pandas as pd

from tests.conftest import sf_folder
from tidemart.jobs import JOBS


def naive_tokens(text, words):
    """Character-by-character tokenizer: NFKC, lower case, letter/digit runs, longest Han match."""
    text = unicodedata.normalize("NFKC", text).lower()
    longest = max(len(w) for w in words)

    def han(ch):
        return unicodedata.name(ch, "").startswith("CJK UNIFIED IDEOGRAPH")

    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if han(ch):
            for size in range(longest, 0, -1):
                piece = text[i:i + size]
                if len(piece) == size and all(han(c) for c in piece) and (size == 1 or piece in words):
                    out.append(piece)
                    i += size
                    break
        elif ch.isalnum():
            j = i
            while j < len(text) and text[j].isalnum() and not han(text[j]):
                j += 1
            out.append(text[i:j])
            i = j
        else:
            i += 1
    return out


def test_device_estimate_within_five_percent(spark):
    folder = sf_folder("sf0.01")
    exact = defaultdict(int)
    for r in JOBS["device_daily_activity"](spark, folder).collect():
        exact[r.cur_date] += 1
    for r in JOBS["daily_device_uv_approx"](spark, folder).collect():
        assert abs(r.devices_estimate - exact[r.cur_date]) <= 0.05 * exact[r.cur_date]


def test_order_value_quantiles_within_two_percent(spark):
    folder = sf_folder("sf0.01")
    lines = JOBS["dwd_order_detail"](spark, folder).toPandas()
    lines["value"] = lines["split_total_amount"].fillna(0).astype(float)
    orders = lines.groupby("order_id").agg(value=("value", "sum"), cur_date=("date_id", "min"),
                                           province_id=("province_id", "max")).reset_index()
    got = JOBS["province_order_amount_quantiles"](spark, folder).toPandas()
    for _, row in got.iterrows():
        grp = orders[(orders.cur_date == row.cur_date) & (
            orders.province_id.isna() if pd.isna(row.province_id) else orders.province_id == row.province_id)]
        values = sorted(grp.value)
        assert len(values) == row.orders
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            exact = next(v for i, v in enumerate(values) if (i + 1) / len(values) >= q)
            assert abs(est - exact) <= 0.02 * abs(exact) + 1e-9


def test_change_topic_round_trip(spark):
    folder = sf_folder("sf0.01")
    out = {r.seq: r for r in JOBS["ods_ingest"](spark, folder).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT seq, \"before\", \"after\", source, op, ts_ms FROM '{folder}/trade_changes.parquet' "
                       f"UNION ALL SELECT seq, \"before\", \"after\", source, op, ts_ms FROM '{folder}/catalog_changes.parquet'"
                       ).fetchall()
    assert len(out) == len(rows)
    for seq, before, after, source, op, ts_ms in rows:
        back = json.loads(out[seq].value)
        assert back == {"before": before, "after": after, "source": source, "op": op, "ts_ms": ts_ms}
        assert (out[seq].db, out[seq].table_name) == (source.get("db"), source.get("table"))
