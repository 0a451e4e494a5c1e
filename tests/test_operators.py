"""Hand-worked cases for the operators, on small rows built here (including odd ones)."""

import json

from pyspark.sql import functions as F

from tidemart.operators.dims import fold_dim_events, routed_dim_events
from tidemart.operators.logs import page_rows, parse_records, repaired_records, split_records
from tidemart.plans.change_log import change_topic_records, status_transitions
from tidemart.plans.trade_facts import cart_additions, cart_state_rows
from tidemart.plans.traffic import home_detail_uv, user_login

CHANGE = ("seq bigint, before map<string,string>, after map<string,string>, "
          "source map<string,string>, op string, ts_ms bigint")
DAY = 86_400_000


def src(table, ts, db="shop"):
    return {"db": db, "table": table, "ts_ms": str(ts), "server_id": "1"}


def changes(spark, rows):
    return spark.createDataFrame(rows, CHANGE)


def test_cart_additions_quantity_rules(spark):
    rows = [
        (1, None, {"id": "c1", "user_id": "u", "sku_id": "s", "sku_num": "2"}, src("cart_info", 10), "c", 11),
        (2, {"sku_num": "2"}, {"id": "c1", "user_id": "u", "sku_num": "5"}, src("cart_info", 20), "u", 21),
        (3, {"sku_num": "5"}, {"id": "c1", "user_id": "u", "sku_num": "5"}, src("cart_info", 30), "u", 31),
        (4, {"sku_num": "5"}, {"id": "c1", "user_id": "u", "sku_num": "1"}, src("cart_info", 40), "u", 41),
        (5, {"sku_num": None}, {"id": "c1", "user_id": "u", "sku_num": "3"}, src("cart_info", 50), "u", 51),
        (6, {"sku_num": "1"}, None, src("cart_info", 60), "d", 61),
    ]
    got = {r.seq: r.sku_num for r in cart_additions(changes(spark, rows)).collect()}
    assert got == {1: 2, 2: 3, 3: 0}


def test_status_transitions_keep_only_changes(spark):
    rows = [
        (1, None, {"id": "o1", "order_status": "1001"}, src("order_info", 10), "c", 11),
        (2, {"order_status": "1001"}, {"id": "o1", "order_status": "1003"}, src("order_info", 20), "u", 21),
        (3, {"order_status": "1001"}, {"id": "o1", "order_status": "1003"}, src("order_info", 20), "u", 99),
        (4, {"order_status": "1003"}, {"id": "o1", "order_status": "1003"}, src("order_info", 30), "u", 31),
        (5, {"order_status": None}, {"id": "o1", "order_status": "0705"}, src("order_info", 40), "u", 41),
    ]
    got = sorted((r.ts_ms, r.from_status, r.to_status) for r in status_transitions(changes(spark, rows)).collect())
    assert got == [(10, None, "1001"), (20, "1001", "1003"), (40, None, "0705")]



def test_dimension_cells_survive_empty_values_and_deletes(spark):
    rules = spark.createDataFrame(
        [("base_trademark", "dim_base_trademark", "id,a,b", "id", ["id", "a", "b"], True)],
        "source_table string, sink_table string, sink_columns string, sink_row_key string, "
        "columns array<string>, accepted boolean")
    t = "base_trademark"
    rows = [
        (1, None, {"id": "1", "a": "x", "b": "y", "logo": "z"}, src(t, 10), "r", 11),
        (2, None, {"id": "1", "a": "", "b": "z"}, src(t, 20), "u", 21),
        (3, None, {"id": "2", "a": "p"}, src(t, 20), "c", 22),
        (4, {"id": "2", "a": "p"}, None, src(t, 30), "d", 31),
        (5, None, {"id": "2", "b": "w"}, src(t, 40), "c", 41),
        (6, None, {"id": "3", "a": "q"}, src(t, 50), "c", 51),
        (7, {"id": "3"}, None, src(t, 60), "d", 61),
        (8, None, {"a": "no key"}, src(t, 70), "c", 71),
        (9, None, {"id": "4", "a": "other db"}, src(t, 70, db="ops_meta"), "c", 72),
    ]
    out = fold_dim_events(routed_dim_events(changes(spark, rows), rules))
    got = {r.row_key: dict(r.cells) for r in out.collect()}
    assert got == {"1": {"id": "1", "a": "x", "b": "z"}, "2": {"id": "2", "b": "w"}}


def test_cart_state_merges_per_column(spark):
    t = "cart_info"
    rows = [
        (2, None, {"id": "c", "sku_name": None, "sku_num": "5", "user_id": "u"}, src(t, 1), "u", 2 * DAY + 2),
        (1, None, {"id": "c", "sku_name": "A", "sku_num": "3", "is_ordered": "1"}, src(t, 1), "c", 2 * DAY + 1),
        (3, None, {"id": "c", "sku_name": "B", "sku_num": None}, src(t, 1), "u", 3 * DAY),
    ]
    ev = changes(spark, rows)
    got = {(r.id, r.ds): r for r in cart_state_rows(ev).collect()}
    day1 = got[("c", "19700103")]
    assert (day1.sku_name, day1.sku_num, day1.is_ordered, day1.user_id) == ("A", 5, 0, "u")
    day2 = got[("c", "19700104")]
    assert (day2.sku_name, day2.sku_num) == ("B", 0)
    again = {(r.id, r.ds): r for r in cart_state_rows(ev.unionByName(ev)).collect()}
    assert again == got


def log(spark, values):
    return spark.createDataFrame([(i, None, v) for i, v in enumerate(values)],
                                 "seq bigint, record_time timestamp, value string")


def test_split_quarantine_and_streams(spark):
    # Log records made up for the test, including malformed text.
    page = {"common": {"mid": "m1", "is_new": "1"}, "page": {"page_id": "home"}, "ts": 1000,
            "err": {"error_code": "500"}, "displays": [{"item": "1"}, {"item": "2"}],
            "actions": [{"action_id": "cart_add", "ts": 1001}]}
    start = {"common": {"mid": "m1"}, "start": {"entry": "icon"}, "err": {"error_code": "1"},
             "displays": [{"item": "9"}], "ts": 2000}
    values = [json.dumps(page), json.dumps(start), "{bad", "[1]", "", "null", "{}", None]
    rows = split_records(repaired_records(log(spark, values))).collect()
    count = {}
    for r in rows:
        count[r.stream] = count.get(r.stream, 0) + 1
    assert count == {"err": 2, "page": 2, "display": 2, "action": 1, "start": 1, "dirty": 4}
    action = [r for r in rows if r.stream == "action"][0]
    assert action.ts is None and action.detail["ts"] == "1001"
    assert sorted(r.raw for r in rows if r.stream == "dirty") == ["", "[1]", "null", "{bad"]


def test_new_visitor_repair(spark):
    def rec(mid, flag, ts):
        return json.dumps({"common": {"mid": mid, "is_new": flag}, "page": {"page_id": "home"}, "ts": ts})
    values = [rec("a", "1", DAY + 1), rec("a", "1", DAY + 2), rec("a", "1", 2 * DAY + 1),
              rec("b", "0", DAY + 1), rec("b", "1", DAY + 5), rec("c", "x", DAY)]
    got = [r.common["is_new"] for r in repaired_records(log(spark, values)).orderBy("seq").collect()]
    assert got == ["1", "1", "0", "0", "0", "x"]


def test_first_visits_and_returning_users(spark):
    def page(mid, pid, ts, uid=None, last=None):
        c = {"mid": mid}
        if uid:
            c["uid"] = uid
        p = {"page_id": pid}
        if last is not None:
            p["last_page_id"] = last
        return json.dumps({"common": c, "page": p, "ts": ts})
    values = [page("m", "home", DAY), page("m", "home", DAY + 1), page("m", "good_detail", DAY + 2),
              page("m", "home", 2 * DAY)]
    pages = page_rows(parse_records(log(spark, values)))
    got = sorted((r.cur_date, r.home_uv_ct, r.good_detail_uv_ct) for r in home_detail_uv(pages).collect())
    assert got == [("1970-01-02", 1, 1), ("1970-01-03", 1, 0)]
    logins = [page("m", "home", d * DAY, uid="u", last="login") for d in (1, 1, 8, 16)]
    logins.append(page("m", "home", 20 * DAY, uid="", last=""))
    pages = page_rows(parse_records(log(spark, logins)))
    got = sorted((r.cur_date, r.uu_ct, r.back_ct) for r in user_login(pages).collect())
    assert got == [("1970-01-02", 1, 0), ("1970-01-09", 1, 0), ("1970-01-17", 1, 1)]


def test_topic_records_round_trip(spark):
    rows = [(1, None, {"id": "1", "x": None}, src("t", 5), "c", 6), (2, {"id": "1"}, None, src("t", 7), "d", 8),
            (3, None, None, src("t", 9), "t", 10)]
    out = change_topic_records(changes(spark, rows)).orderBy("seq").collect()
    back = [json.loads(r.value) for r in out]
    assert back[0] == {"before": None, "after": {"id": "1", "x": None}, "source": src("t", 5), "op": "c", "ts_ms": 6}
    assert back[1]["after"] is None and back[2]["before"] is None and back[2]["after"] is None
