"""App log operators: quarantine, new-visitor repair and the stream split.

A log record is one JSON object: ``common`` (device fields), then ``page`` or
``start``, optional ``err``, ``displays`` and ``actions`` arrays, and ``ts``
(device time, epoch ms). Text that is not a JSON object is quarantined as
dirty. Parsing happens once per record, JVM-side, into a variant; fields are
read from it as string maps, so numbers keep their JSON text and unknown keys
survive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.times import day_number, number_ms
from tidemart.functions.values import is_blank
from tidemart.sources.stores import stored

STREAMS = ("dirty", "err", "start", "page", "display", "action")
TEXT_MAP = "map<string,string>"


FIELDS = {"common": TEXT_MAP, "page": TEXT_MAP, "start": TEXT_MAP, "err": TEXT_MAP,
          "displays": f"array<{TEXT_MAP}>", "actions": f"array<{TEXT_MAP}>"}
# The fields that page summaries need.
PAGE_FIELDS = ("common", "page", "start")


JSON_OPTIONS = {"allowSingleQuotes": "false"}
# A number with a fraction or an exponent, after anything outside it that isn't inside a text.
LOSSY_NUMBER = r"[:\[,]\s*-?[0-9]+(\.[0-9]|[eE])"
NUMBER_OUTSIDE_TEXT = (r'\G((?:[^"]|"(?:[^"\\]|\\.)*+")*?[:\[,]\s*)'
                       r'(-?[0-9]+(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))(?=\s*[,}\]])')


def exact_numbers(value: Column) -> Column:
    """The record with fractions and exponents quoted, so that parsing keeps their text (``10.50``, ``1.0E3``)."""
    return F.when(value.rlike(LOSSY_NUMBER), F.regexp_replace(value, NUMBER_OUTSIDE_TEXT, '$1"$2"')).otherwise(value)


def is_one_object(value: Column) -> Column:
    """Whether the text is one JSON object and nothing else: as an array's content it makes one element."""
    one = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<struct<ts:string>>", JSON_OPTIONS)
    in_braces = (value.startswith("{") | value.rlike(r"^\s*\{")) & (value.endswith("}") | value.rlike(r"\}\s*$"))
    # One comparison, so that the text is parsed once: a second use of the array would parse it again.
    return F.coalesce(in_braces & (F.transform(one, lambda element: element.isNotNull()) == F.array(F.lit(True))), F.lit(False))


def _variant_field(path: str, data_type: str) -> Column:
    return F.expr(f"try_variant_get(try_parse_json(exact), '{path}', '{data_type}')")


def distinct_records(app_log: DataFrame) -> DataFrame:
    """Landed records once per offset (segments may have been landed twice); tombstones skipped.

    Copies are equal in every column, so grouping on all columns keeps one of
    each; the grouping needs no aggregation buffer and stays a hash aggregate.
    """
    return app_log.filter(F.col("value").isNotNull()).select("seq", "record_time", "value").distinct()


def parse_records(records: DataFrame, fields: Iterable[str] = tuple(FIELDS)) -> DataFrame:
    """Parse each record once. Adds ``is_object``, ``ts``, ``mid`` and ``fields``
    (``common`` among them), by default all: ``common``, ``page``, ``start``, ``err``,
    ``displays`` and ``actions``. The parser skips the others.

    The fast path reads the typed view with ``from_json``. Text it cannot fit
    (not an object, or a field of an unexpected shape) is re-read as a
    variant, which decides exactly whether it is an object and reads each
    field on its own; only those rare rows pay for the second parse.
    """
    # The typed view of a record; "_corrupt" receives text that does not fit it.
    types = {name: FIELDS[name] for name in fields}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items()) + ", ts string, _corrupt string"
    typed = records.withColumn("exact", exact_numbers(F.col("value"))).withColumn(
        "_one", is_one_object(F.col("value"))).withColumn(
        "_j", F.from_json(F.when(F.col("_one"), F.col("exact")), schema, JSON_OPTIONS | {"columnNameOfCorruptRecord": "_corrupt"}))
    fast = F.col("_j").isNotNull() & F.col("_j")["_corrupt"].isNull()
    is_object = F.col("_one") & (fast | F.coalesce(
        F.expr("try_variant_get(try_parse_json(exact), '$', 'map<string,variant>') is not null"), F.lit(False)))
    ts = F.when(fast, number_ms(F.col("_j")["ts"])).when(F.col("_one"), number_ms(_variant_field("$.ts", "string")))
    values = [F.when(fast, F.col("_j")[name]).when(F.col("_one"), _variant_field(f"$.{name}", dtype)).alias(name)
              for name, dtype in types.items()]
    parsed = F.struct(is_object.alias("is_object"), ts.alias("ts"), *values)
    # Filters aren't moved below a generator; below a projection they would take copies of the whole parse with them.
    out = typed.select("seq", "record_time", "value", F.inline(F.array(parsed)))
    return out.withColumn("mid", F.col("common")["mid"])


def log_records(app_log: DataFrame) -> DataFrame:
    """Distinct, parsed records (dirty ones included, flagged by ``is_object``)."""
    return parse_records(distinct_records(app_log))


# The fields the new-visitor repair needs; other fields are skipped by the parser.
ANCHOR_SCHEMA = "common struct<mid: string, is_new: string>, ts string, _corrupt string"


def new_visitor_anchor(records: DataFrame, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Per device, the anchor day of the new-visitor repair.

    The device's first record (by ``order``) fixes the day on which it was new:
    that record's own day when it says ``is_new = '1'``, else the day before.

    ``records`` are landed records (``seq``, ``record_time``, ``value``); copies
    don't matter, so they need no shuffle first. Only the three needed fields are
    parsed, and the aggregation is reduced map-side, so a device sending a
    large share of all records costs no more than any other. A record the
    narrow view cannot fit has no usable ``common`` object, hence no device
    id, so it could not anchor anyway.
    """
    return anchor_days(first_records(narrow_records(records), order))


def narrow_records(records: DataFrame) -> DataFrame:
    """``seq, record_time, mid, is_new, ts`` of landed records that have a device id and a time."""
    j = F.from_json(F.col("value"), ANCHOR_SCHEMA, JSON_OPTIONS | {"columnNameOfCorruptRecord": "_corrupt"})
    parsed = records.filter(is_one_object(F.col("value"))).select("seq", "record_time", j.alias("_j"))
    keyed = parsed.filter(F.col("_j").isNotNull() & F.col("_j")["_corrupt"].isNull()).select(
        "seq", "record_time", F.col("_j")["common"]["mid"].alias("mid"),
        F.col("_j")["common"]["is_new"].alias("is_new"), number_ms(F.col("_j")["ts"]).alias("ts"))
    return keyed.filter(F.col("mid").isNotNull() & F.col("ts").isNotNull())


def first_records(keyed: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Per device, its first record by ``order``: ``mid, first`` (struct with ``ts`` and ``is_new``)."""
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)])
    return keyed.groupBy("mid").agg(F.min(F.struct(key.alias("key"), "ts", "is_new")).alias("first"))


def anchor_days(firsts: DataFrame) -> DataFrame:
    """The anchor day from each device's first record."""
    first_day = day_number(F.col("first.ts"))
    anchor = F.when(F.col("first.is_new") == "1", first_day).otherwise(first_day - 1)
    return firsts.select("mid", anchor.alias("anchor_day"))


def repair_new_visitor(records: DataFrame, anchors: DataFrame) -> DataFrame:
    """Replace ``common.is_new`` '1' by '0' on any day other than the device's anchor day.

    Records without ``mid`` or ``ts`` are left as they are. The join back to
    the records is on device id. ``anchors`` has one row per device; stored
    before the join (see ``repaired_records``), it is broadcast when small, else
    a hot device's records are split over tasks (adaptive skew join, which
    can't split what an aggregation above it has brought together).
    Keeps the flag as sent in ``sent_is_new``.
    """
    j = records.join(anchors, "mid", "left")
    wrong = ((F.col("common")["is_new"] == "1") & F.col("ts").isNotNull()
             & F.col("anchor_day").isNotNull() & (day_number(F.col("ts")) != F.col("anchor_day")))
    fixed = F.transform_values("common", lambda k, v: F.when((k == "is_new") & wrong, F.lit("0")).otherwise(v))
    j = j.withColumn("sent_is_new", F.col("common")["is_new"])
    return j.withColumn("common", F.when(wrong, fixed).otherwise(F.col("common"))).drop("anchor_day")


def repaired_records(app_log: DataFrame, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Distinct, parsed records with the new-visitor flag repaired.

    ``order`` picks each device's first record: device time by default, or
    arrival (``("record_time", "seq")``) as a stream sees it.
    """
    anchors = stored(new_visitor_anchor(app_log, order), "new-visitor-anchors")
    return repair_new_visitor(log_records(app_log), anchors)


# --- the split ----------------------------------------------------------------------------

SPLIT_COLUMNS = ["stream", "seq", "idx", "ts", "common", "page", "start", "detail", "raw"]
SPLIT_ROW_ARRAY = ("array<struct<stream:string,seq:bigint,idx:int,ts:bigint,common:map<string,string>,"
                   "page:map<string,string>,start:map<string,string>,detail:map<string,string>,raw:string>>")


def _row(stream: str, idx: Column, ts: Column, common: Column, page: Column, start: Column,
         detail: Column, raw: Column) -> Column:
    return F.struct(F.lit(stream).alias("stream"), F.col("seq").alias("seq"), idx.cast("int").alias("idx"),
                    ts.alias("ts"), common.alias("common"), page.alias("page"), start.alias("start"),
                    detail.alias("detail"), raw.alias("raw"))


def split_records(records: DataFrame) -> DataFrame:
    """Split records into the six streams in one pass (one generator, no unions).

    - not an object: one ``dirty`` row holding the raw text;
    - with ``err``: an ``err`` row (detail = err), and the record continues;
    - with ``start``: a ``start`` row;
    - otherwise a ``page`` row, one ``display`` row per displayed item and one
      ``action`` row per action (``idx`` is the position; actions carry no ``ts``).
    """
    zero = F.lit(0)
    null_map = F.lit(None).cast(TEXT_MAP)
    null_ts = F.lit(None).cast("bigint")
    null_raw = F.lit(None).cast("string")
    c, p, s, ts = F.col("common"), F.col("page"), F.col("start"), F.col("ts")
    dirty = F.array(_row("dirty", zero, null_ts, null_map, null_map, null_map, null_map, F.col("value")))
    err = F.when(F.col("err").isNotNull(),
                 F.array(_row("err", zero, ts, c, p, s, F.col("err"), null_raw)))
    start = F.when(s.isNotNull(), F.array(_row("start", zero, ts, c, p, s, null_map, null_raw)))
    page = F.when(s.isNull(), F.array(_row("page", zero, ts, c, p, null_map, null_map, null_raw)))
    displays = F.when(s.isNull(), F.transform(
        F.coalesce(F.col("displays"), F.array().cast(f"array<{TEXT_MAP}>")),
        lambda d, i: _row("display", i, ts, c, p, null_map, d, null_raw)))
    actions = F.when(s.isNull(), F.transform(
        F.coalesce(F.col("actions"), F.array().cast(f"array<{TEXT_MAP}>")),
        lambda a, i: _row("action", i, null_ts, c, p, null_map, a, null_raw)))
    empty = F.array().cast(SPLIT_ROW_ARRAY)
    parts = [F.coalesce(x, empty) for x in (err, start, page, displays, actions)]
    rows = F.when(~F.col("is_object"), dirty).otherwise(F.concat(*parts))
    return records.select(F.inline(rows)).select(*SPLIT_COLUMNS)


KIND = "kind"


def record_kind() -> Column:
    """``dirty`` (not an object), ``start`` or ``page``."""
    return F.when(~F.col("is_object"), "dirty").when(F.col("start").isNotNull(), "start").otherwise("page")


def of_kind(records: DataFrame, kind: str) -> DataFrame:
    """The ``start`` or ``page`` records. In a landed log the kind is a partition, so that others aren't read."""
    if KIND in records.columns:
        return records.filter(F.col(KIND) == kind)
    return records.filter(F.col("is_object") & (F.col("start").isNotNull() if kind == "start" else F.col("start").isNull()))


def page_rows(records: DataFrame) -> DataFrame:
    """The ``page`` stream without materialising the other streams.

    Adds flat columns used by the summaries: ``page_id``, ``last_page_id``,
    ``is_session_start`` and ``during_ms``.
    """
    pages = of_kind(records, "page")
    p = F.col("page")
    return pages.select(
        "seq", "record_time", "ts", "mid", "common", "page",
        p["page_id"].alias("page_id"), p["last_page_id"].alias("last_page_id"),
        is_blank(p["last_page_id"]).alias("is_session_start"),
        F.coalesce(F.col("page")["during_time"].try_cast("bigint"), F.lit(0).cast("bigint")).alias("during_ms"))
