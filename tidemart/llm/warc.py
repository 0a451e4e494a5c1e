"""Write pages to WARC files and read them back as a table of payload chunks."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.rows import ROW, identified, python_ready, stored

#: Ends a header block, and also each record; so it can serve as the text writer's line end.
GAP = b"\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, chunk_no int, chunk binary, bytes_so_far long, digest_so_far string, last boolean, "
          "record_type string, page_id string, refers_to string")


def record_id(file: int, number: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{file}/{number}')}>"


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A record up to its closing gap; fields without a value are left out."""
    lines = [f"{k}: {str(v).translate({10: ' ', 13: ' '})}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + GAP + block


def page_records(row: dict, date: str, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page: a response, with continuations if it is long, or a revisit without payload."""
    payload = (row["payload"] or "").encode()
    own = record_id(row[ROW[0]], row[ROW[1]])
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}").encode() + GAP
    fields = {"WARC-Record-ID": own, "WARC-Date": date, "WARC-Target-URI": row["url"] or "about:blank", "Page-Id": row["id"],
              "WARC-Payload-Digest": f"sha256:{row['digest']}", "Content-Type": "application/http; msgtype=response"}
    if row["kept_file"] is not None:
        yield record({"WARC-Type": "revisit", **fields, "WARC-Profile": REVISIT, "Page-Refers-To": row["refers_to"],
                      "WARC-Refers-To": record_id(row["kept_file"], row["kept_no"]), "Payload-Length": len(payload)}, http)
        return
    parts = [payload[at:at + chunk_bytes] for at in range(0, len(payload), chunk_bytes)] or [b""]
    yield record({"WARC-Type": "response", **fields, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, http + parts[0])
    for n, part in enumerate(parts[1:], 2):
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": record_id(row[ROW[0]], f"{row[ROW[1]]}/{n}"), "WARC-Date": date,
                      "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": n,
                      "WARC-Segment-Total-Length": len(http) + len(payload) if n == len(parts) else None}, part)


def write_warc(pages: DataFrame, path: str, date: str, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html", chunk_bytes: int = 1 << 20, least_bytes: int = 100) -> None:
    """Write one record per page to gzipped WARC files in the new folder ``path``.

    Of pages with the same payload of at least ``least_bytes``, the one with the smallest id (then
    the first) is stored; the others become revisits of it. Payloads over ``chunk_bytes`` are
    segmented into continuation records. A null payload counts as empty; null and repeated ids
    and null addresses are written as they come; an empty table gives no records.
    """
    rows = python_ready(identified(pages, id_column, url_column, payload_column)).toDF(*ROW, "id", "url", "payload")
    html = F.coalesce("payload", F.lit(""))
    digests = stored(rows.select(*ROW, "id", F.octet_length(html).alias("bytes"), F.sha2(html, 256).alias("digest")), "warc-digests")
    kept = (digests.where(F.col("bytes") >= least_bytes).groupBy("digest")
            .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", *ROW)).alias("kept"), F.count("*").alias("n")).where("n > 1"))
    again = stored(digests.join(kept, "digest").where((F.col(ROW[0]) != F.col("kept")[ROW[0]]) | (F.col(ROW[1]) != F.col("kept")[ROW[1]]))
                   .select(*ROW, F.col("kept")["id"].alias("refers_to"), F.col("kept")[ROW[0]].alias("kept_file"),
                           F.col("kept")[ROW[1]].alias("kept_no")), "warc-revisits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                records = [r for row in batch.slice(at, 64).to_pylist() for r in page_records(row, date, chunk_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    records = rows.withColumn("digest", F.sha2(html, 256)).join(again, ROW, "left").mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.text(path, compression="gzip", lineSep=GAP.decode())


class RecordReader:
    """Reads WARC records from a stream of bytes, holding no more than a piece of one."""

    def __init__(self):
        self.buffer = b""
        self.fields: dict[str, str] | None = None
        self.left = 0
        self.in_http = False
        self.origin: dict[str, str] = {}
        self.digest, self.size, self.number = hashlib.sha256(), 0, 0

    def feed(self, data: bytes) -> Iterator[tuple]:
        """Rows of ``CHUNKS`` for the payload bytes that ``data`` completes."""
        self.buffer += data
        while True:
            if self.fields is None:
                self.buffer = self.buffer.lstrip(b"\r\n")
                head, gap, rest = self.buffer.partition(GAP)
                if not gap:
                    return
                self.start(dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest)
            elif self.in_http:
                head, gap, rest = self.buffer.partition(GAP)
                if not gap:
                    return
                self.in_http = False
                self.left -= len(head) + len(gap)
                self.buffer = rest
            else:
                part, self.buffer = self.buffer[:self.left], self.buffer[self.left:]
                self.left -= len(part)
                self.digest.update(part)
                self.size += len(part)
                if part or not self.left:
                    yield self.row(part)
                if self.left:
                    return
                self.fields = None

    def start(self, fields: dict[str, str], rest: bytes) -> None:
        self.fields, self.buffer, self.left = fields, rest, int(fields["Content-Length"])
        self.in_http = fields["WARC-Type"] != "continuation"
        if self.in_http:
            self.origin, self.digest, self.size, self.number = fields, hashlib.sha256(), 0, 0

    def row(self, part: bytes) -> tuple:
        first, now = self.origin, self.fields
        last = not self.left and ("WARC-Segment-Number" not in first or "WARC-Segment-Total-Length" in now)
        size, digest = self.size, self.digest.hexdigest()
        if first["WARC-Type"] == "revisit":
            size, digest = int(first["Payload-Length"]), first["WARC-Payload-Digest"].partition(":")[2]
        elif last and f"sha256:{digest}" != first["WARC-Payload-Digest"]:
            raise ValueError(f"record {first['WARC-Record-ID']} doesn't have its digest")
        self.number += 1
        return (first["WARC-Record-ID"], self.number - 1, part, size, digest, last, first["WARC-Type"], first.get("Page-Id"),
                first.get("Page-Refers-To"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder that ``write_warc`` made as rows of ``CHUNKS``.

    A payload comes as one row per chunk, numbered from 0, each with the size and SHA-256 of the
    payload so far; the row marked ``last`` has those of the whole. A revisit has one row without
    bytes and the size and digest of the payload it repeats. A file is read as a stream by one
    task. A payload that doesn't match its record's digest ends the job.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, names = RecordReader(), [f.split()[0] for f in CHUNKS.split(", ")]
        for batch in batches:
            found = [row for piece in batch.column(0) for row in reader.feed(piece.as_py() + GAP)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_(),
                                                                  pa.string(), pa.string(), pa.string()))], names=names)

    lines = spark.read.text(path, lineSep=GAP.decode())
    return python_ready(lines).select(F.col("value").cast("binary")).mapInArrow(run, CHUNKS)
