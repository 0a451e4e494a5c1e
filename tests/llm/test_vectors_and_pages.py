"""Embeddings against all pairs, and pages through WARC files and back."""

import hashlib
import math

import numpy as np
import pytest

from tidemart.llm import fuse_filter, vector_dedup, warc


def vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = [(int(i), (c + rng.normal(size=16) * s).tolist(), int(i % 3)) for i, (c, s) in enumerate(
        (centres[k % 12], [0.02, 0.15, 0.25][k % 3]) for k in range(150))]
    rows += [(200 + i, rows[0][1], rows[0][2]) for i in range(5)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0), (304, rows[1][1], None),
             (305, [1.0, 2.0], 0), (306, [2.0, 4.0], 0), (307, [float("inf")] * 16, 0), (308, [], 0), (3, rows[9][1], rows[9][2]),
             (None, rows[12][1], rows[12][2])]
    return rows


@pytest.mark.parametrize("tile_rows", [7, 1024])
def test_near_vectors(spark, tile_rows):
    rows = vectors()
    fit = [g is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v, g in rows]
    linked = [[j for j, (_, w, h) in enumerate(rows) if i != j and fit[i] and fit[j] and g == h and len(v) == len(w)
               and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98] for i, (_, v, g) in enumerate(rows)]
    least = [r[0] for r in rows]
    for _ in rows:
        least = [min((least[j] for j in [i, *linked[i]] if least[j] is not None), default=None) for i in range(len(rows))]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id bigint, embedding array<double>, label int, weight string")
    found = vector_dedup.near_duplicate_vectors(df, tile_rows=tile_rows).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        ((r[0], len(n), c, r[0] == c) for r, n, c in zip(rows, linked, least)), key=repr)
    assert any(linked)


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vector_dedup.near_duplicate_vectors(df).collect() == []


def test_filter_holds_its_keys():
    for size in (1, 2, 3, 10, 5000):
        keys = np.random.default_rng(size).integers(0, 2 ** 63, size).astype(np.uint64)
        built = fuse_filter.build_filter(keys)
        assert fuse_filter.contains(keys, *built).all()
        assert fuse_filter.contains(np.arange(50_000, dtype=np.uint64), *built).mean() < 0.01


def test_warc_round_trip(spark, tmp_path):
    """Payloads with record ends, header-like text and many chunks come back byte for byte."""
    long = "".join(f"<p>é{i}</p>\r\n\r\nWARC/1.1\r\n" for i in range(3000))
    html = ["<a>" * 40, "<a>" * 40, "short", "short", None, "", long, long + "\r\n", "x\r\n\r\n" * 50, "\r\n\r\n" * 30, "<a>" * 40]
    rows = [(i, None if i == 2 else f"http://example.com/{i}\r\nx", h, "clash") for i, h in enumerate(html)] + [(None, None, "null id", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    path = str(tmp_path / "archive")
    warc.write_warc(pages, path, "2025-01-01T00:00:00Z", chunk_bytes=1000)
    payloads, results = {}, []
    for r in sorted(warc.read_warc(spark, path).collect(), key=lambda r: (r.record_id, r.chunk_no)):
        payloads[r.record_id] = payloads.get(r.record_id, b"") + r.chunk
        if r.record_type == "response":
            assert r.digest_so_far == hashlib.sha256(payloads[r.record_id]).hexdigest() and r.bytes_so_far == len(payloads[r.record_id])
        if r.last:
            results.append((r.page_id, r.bytes_so_far, r.digest_so_far, r.record_type, r.refers_to))
    expected = [(str(i) if i is not None else None, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                 *(("revisit", "0") if i in (1, 10) else ("response", None))) for i, _, h, _ in rows]
    assert sorted(results, key=repr) == sorted(expected, key=repr)
    warc.write_warc(pages.limit(0), str(tmp_path / "none"), "2025-01-01T00:00:00Z")
    assert warc.read_warc(spark, str(tmp_path / "none")).collect() == []
