"""The expiring new-visitor repair against a plain sequential replay."""

from collections import defaultdict

from tests.conftest import sf_folder
from tidemart.jobs import JOBS

DAY = 86_400_000


def replay(rows, ttl=10_000):
    by_mid = defaultdict(list)
    for seq, mid, ts, flag in rows:
        by_mid[mid].append((ts, seq, flag))
    out = {}
    for mid, recs in by_mid.items():
        stored, set_at = None, None
        for ts, seq, flag in sorted(recs):
            if set_at is None or ts - set_at >= ttl:
                stored = ts // DAY if flag == "1" else ts // DAY - 1
                set_at = ts
                out[seq] = flag
            else:
                out[seq] = "0" if flag == "1" and ts // DAY != stored else flag
    return out


def test_matches_replay_on_log(spark):
    df = JOBS["repair_new_visitor_ttl"](spark, sf_folder("sf0.01"))
    got = {r.seq: r.is_new for r in df.collect()}
    rows = [(r.seq, r.mid, r.ts, r.is_new) for r in df.collect()]
    # The replay needs the flags as sent; rebuild them from the records.
    from tidemart.operators.logs import log_records
    from tidemart.sources.tables import read_app_log
    recs = log_records(read_app_log(spark, sf_folder("sf0.01"))).filter(
        "is_object and mid is not null and ts is not null").selectExpr("seq", "mid", "ts", "common['is_new'] as f")
    sent = [(r.seq, r.mid, r.ts, r.f) for r in recs.collect()]
    assert len(rows) == len(sent)
    assert got == replay(sent)
