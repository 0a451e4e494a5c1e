"""Change-log jobs: publishing, validation, auditing and fact routing.

These read the raw change tables as they are, with no cleaning first: they are
the jobs that decide what is clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.times import DAY_MS, day_number, ms_date
from tidemart.operators.cdc import (CHANGE_OPS, canonical_map, latest_by, row_image, source_db, source_ms, source_table,
                                    table_filter)
from tidemart.operators.dims import SHOP_DB
from tidemart.operators.rules import fact_rule_versions, keep_columns
from tidemart.session import job_folder, use_warehouse_clock
from tidemart.sources.stores import stored
from tidemart.sources.tables import read_config_changes, read_shop_changes, read_trade_changes

ENVELOPE_FIELDS = ["before", "after", "source", "op", "ts_ms"]
EVENT_SCHEMA = "before map<string,string>, after map<string,string>, source map<string,string>, op string, ts_ms bigint"


def change_topic_records(changes: DataFrame) -> DataFrame:
    """Change events as JSON records of one topic, keyed by offset.

    ``value`` serializes the whole envelope, null fields included, so parsing
    it gives back the event exactly.
    """
    value = F.to_json(F.struct(*ENVELOPE_FIELDS), {"ignoreNullFields": "false"})
    return changes.select("seq", source_db().alias("db"), source_table().alias("table_name"), "op", "ts_ms",
                          value.alias("value"))


def topic_events(records: DataFrame) -> DataFrame:
    """The typed events in the change topic's JSON records: ``seq`` and the envelope."""
    return records.select("seq", F.from_json("value", EVENT_SCHEMA).alias("e")).select("seq", "e.*")


def failed_check() -> Column:
    """The first check that an event fails; null for a valid one."""
    image = row_image()
    return (F.when(~F.coalesce(source_db() == F.lit(SHOP_DB), F.lit(False)), F.lit("other_db"))
            .when(~F.coalesce(F.col("op").isin(*CHANGE_OPS), F.lit(False)), F.lit("bad_op"))
            .when(image.isNull() | (F.size(image) == 0), F.lit("empty_image")))


def routed_by_check(changes: DataFrame, strict: bool = False) -> DataFrame:
    """Events unchanged, with ``reason`` and the ``destination`` they go to: ``clean`` or ``quarantine``.

    With ``strict``, the first invalid event fails the job instead.
    """
    reason = failed_check()
    invalid = F.lit("quarantine")
    if strict:
        invalid = F.raise_error(F.concat(F.lit("invalid change event "), F.col("seq"), F.lit(": "), reason)).cast("string")
    return changes.withColumn("reason", reason).withColumn(
        "destination", F.when(reason.isNull(), F.lit("clean")).otherwise(invalid))


def row_log(events: DataFrame) -> DataFrame:
    """Valid events as an upsert log keyed by table and row key; null ``cells`` delete the row.

    The key is the image's ``id`` (``dic_code`` in the dictionary). Events without one are skipped.
    """
    table, image = source_table(), row_image()
    row_key = F.when(table == "base_dic", image["dic_code"]).otherwise(image["id"])
    keyed = events.filter(failed_check().isNull()).select(
        table.alias("table_name"), row_key.alias("row_key"), source_ms().alias("sts"), "seq",
        F.when(F.col("op") != "d", F.col("after")).alias("cells"))
    return keyed.filter(F.col("row_key") != "")


def current_rows(log: DataFrame) -> DataFrame:
    """The rows behind an upsert log: each key's latest record, unless that deletes it.

    Records read twice or in another order give the same rows.
    """
    last = latest_by(log, ["table_name", "row_key"], ["sts", "seq"])
    return last.filter(F.col("cells").isNotNull()).select("table_name", "row_key", "cells")


def daily_changes(log: DataFrame) -> DataFrame:
    """What each UTC day did to each row of an upsert log, all told: ``change_date, table_name, row_key, change, cells``.

    Of a row's records of a day the latest counts. It is compared with the state that the day
    before left, so what was changed back, or created and deleted within the day, doesn't come out.
    The result is an upsert log by day: null ``cells`` delete the row.
    """
    row = ["table_name", "row_key"]
    days = latest_by(log.filter(F.col("sts").isNotNull()).withColumn("day", day_number(F.col("sts"))), [*row, "day"], ["sts", "seq"])
    content = F.when(F.col("cells").isNotNull(), canonical_map(F.col("cells")))
    states = days.withColumn("new", content)
    states = states.withColumn("old", F.lag("new").over(Window.partitionBy(*row).orderBy("day")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return states.filter(~F.col("new").eqNullSafe(F.col("old"))).select(
        ms_date(F.col("day") * DAY_MS).alias("change_date"), *row, change.alias("change"), "cells")


def apply_daily_changes(changes: DataFrame) -> DataFrame:
    """The rows that all daily changes together leave, for copies that follow day by day."""
    last = latest_by(changes, ["table_name", "row_key"], ["change_date"])
    return last.filter(F.col("cells").isNotNull()).select("table_name", "row_key", "cells")


def validate_changes(changes: DataFrame) -> DataFrame:
    """Each event with ``valid`` and the first failed check as ``reason``."""
    reason = failed_check()
    return changes.select("seq", source_table().alias("table_name"), "op", reason.isNull().alias("valid"),
                          reason.alias("reason"))


def copy_groups(changes: DataFrame) -> DataFrame:
    """Groups of events equal in source, op, before and after (maps compared as entry sets).

    A 256-bit digest stands for the images, so they are never shuffled.
    """
    images = F.struct(*[canonical_map(F.col(c)).alias(c) for c in ("source", "before", "after")])
    keyed = changes.select(
        "seq", "ts_ms", "op", source_db().alias("db"), source_table().alias("table_name"),
        source_ms().alias("sts"), F.sha2(F.to_json(images, {"ignoreNullFields": "false"}), 256).alias("digest"))
    return keyed.groupBy("digest", "op").agg(
        F.first("db").alias("db"), F.first("table_name").alias("table_name"),
        F.count("*").alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min("sts").alias("first_ms"), F.max("sts").alias("last_ms"),
        F.max(F.col("ts_ms") - F.col("sts")).alias("max_lag_ms"))


def routed_facts(trade: DataFrame, config_changes: DataFrame) -> DataFrame:
    """Fact changes routed by the fact rules in force when each event was captured.

    Rule versions carry the span of capture time they are in force; the join
    is an equality on (table, operation) plus a range on capture time. The rule
    side is small and is broadcast after a size check.
    """
    versions = fact_rule_versions(config_changes)
    ev = trade.filter(source_db() == F.lit(SHOP_DB)).select(
        "seq", source_table().alias("source_table"), "op", "ts_ms", row_image().alias("image"),
        F.when(F.col("op") == "r", F.lit("c")).otherwise(F.col("op")).alias("match_op"))
    v = F.broadcast(versions.filter(~F.col("removed")))  # one row per edit of a rule
    cond = ((ev["source_table"] == v["source_table"]) & (ev["match_op"] == v["rule_op"])
            & (ev["ts_ms"] >= v["valid_from"]) & (v["valid_to"].isNull() | (ev["ts_ms"] < v["valid_to"])))
    j = ev.join(v, cond)
    data = F.when(F.col("image").isNotNull(), keep_columns(F.col("image"), F.col("columns")))
    return j.select("sink_table", "seq", ev["source_table"], "op", "ts_ms", data.alias("data"))


def status_transitions(trade: DataFrame) -> DataFrame:
    """Every change of an order's status (insert: from null), re-deliveries collapsed."""
    ev = trade.filter(table_filter(trade, ["order_info"]))
    old, new = F.col("before")["order_status"], F.col("after")["order_status"]
    inserts = ev.filter(F.col("op").isin("c", "r")).select(
        F.col("after")["id"].alias("order_id"), source_ms().alias("ts_ms"),
        F.lit(None).cast("string").alias("from_status"), new.alias("to_status"))
    updates = ev.filter((F.col("op") == "u") & ~old.eqNullSafe(new)).select(
        F.col("after")["id"].alias("order_id"), source_ms().alias("ts_ms"),
        old.alias("from_status"), new.alias("to_status"))
    rows = inserts.unionByName(updates).distinct()
    return rows.withColumn("change_time", F.timestamp_millis(F.col("ts_ms")))


# --- jobs -----------------------------------------------------------------------------------

def ods_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured shop change as a JSON record of the change topic, unmodified."""
    use_warehouse_clock(spark)
    return change_topic_records(read_shop_changes(spark, folder))


def cdc_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validation verdict for every captured change event."""
    use_warehouse_clock(spark)
    return validate_changes(read_shop_changes(spark, folder))


def cdc_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per database, table and operation: volume, re-deliveries, time range and capture lag."""
    use_warehouse_clock(spark)
    groups = copy_groups(read_shop_changes(spark, folder))
    return groups.groupBy("db", "table_name", "op").agg(
        F.sum("copies").alias("events"), F.sum(F.col("copies") - 1).alias("redelivered"),
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
        F.max("max_lag_ms").alias("max_lag_ms"))


def redelivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of change events delivered more than once."""
    use_warehouse_clock(spark)
    groups = copy_groups(read_shop_changes(spark, folder)).filter(F.col("copies") >= 2)
    return groups.select("first_seq", "last_seq", "copies", "table_name", "op")


def dwd_routed_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Simple fact changes routed to the topics their rules name, listed columns only."""
    use_warehouse_clock(spark)
    return routed_facts(read_trade_changes(spark, folder), read_config_changes(spark, folder))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Order status history."""
    use_warehouse_clock(spark)
    return status_transitions(read_trade_changes(spark, folder))


def validated_changes(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every change event unchanged, bound for the clean topic or, with a reason, for quarantine."""
    use_warehouse_clock(spark)
    return routed_by_check(read_shop_changes(spark, folder), strict)


def shop_table_rows(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Current rows of the shop's tables (all, or those named), rebuilt from the published change topic.

    The topic's records are written as a keyed log to the shared job folder, and the rows are read from there.
    """
    use_warehouse_clock(spark)
    changes = read_shop_changes(spark, folder)
    if tables:
        changes = changes.filter(table_filter(changes, tables))
    path = job_folder(spark, "shop-row-log")
    row_log(topic_events(change_topic_records(changes))).write.parquet(path)
    return current_rows(spark.read.parquet(path))


def shop_table_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of every shop table, all cells as last written."""
    return shop_table_rows(spark, folder)


def shop_table_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's net changes of every shop table, deletes included, so that copies elsewhere can follow day by day.

    Events whose change time isn't a whole number belong to no day and are left out.
    """
    use_warehouse_clock(spark)
    dated = read_shop_changes(spark, folder).filter(F.col("source")["ts_ms"].rlike("^-?[0-9]+$"))
    return stored(daily_changes(row_log(dated)), "daily-changes")
