"""Order lines as signed change rows: out at once, corrected when an activity or coupon arrives later.

After each change event the order-line table may gain, lose or change rows. Every such change is
published as the old row with ``sign`` -1 and the new one with ``sign`` 1, so any sum over the
change rows is right at every moment, without waiting for what may still come.

A line's row follows from the latest of its own versions whose order is known, the latest version
of that order, and its latest activity and coupon. All of these only move forward in
(database change time, offset), so the row after each event is a running maximum over the events
of that line in order of arrival.

The stream keeps these events in two stores, by order and by line, each split by a hash of its
key. A batch reads and publishes only the buckets that its keys fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.operators.cdc import table_events
from tidemart.plans.trade_facts import LINE_COLUMNS, after, line_values
from tidemart.session import checkpoint_root
from tidemart.streaming.runner import run_until_caught_up
from tidemart.streaming.versions import VersionedTable

BUCKETS = 256


def _places() -> list[Column]:
    """``at``, where an event stands in order of arrival, and ``position``, where in order of change."""
    return [F.struct("batch", "ts_ms", "seq").alias("at"), F.struct("sts", "seq").alias("position")]


def order_events(trade: DataFrame) -> DataFrame:
    """Inserted lines and orders: ``order_id, id`` (of a line), ``at`` (arrival), ``position``, and ``line`` or ``customer``."""
    lines = table_events(trade, "order_detail", ("c",)).select(
        after("order_id").alias("order_id"), after("id").alias("id"), *_places(),
        F.struct(*line_values(F.col("after")), F.col("sts").alias("ts_ms")).alias("line")).filter(F.col("id").isNotNull())
    orders = table_events(trade, "order_info", ("c",)).select(
        after("id").alias("order_id"), *_places(),
        F.struct(after("user_id").alias("user_id"), after("province_id").alias("province_id")).alias("customer"))
    return lines.unionByName(orders, allowMissingColumns=True).filter(F.col("order_id").isNotNull())


def extra_events(trade: DataFrame) -> DataFrame:
    """Inserted activities and coupons of lines: ``id, at, position``, and ``activity`` or ``coupon``."""
    activities = table_events(trade, "order_detail_activity", ("c",)).select(
        after("order_detail_id").alias("id"), *_places(),
        F.struct(after("activity_id").alias("activity_id"), after("activity_rule_id").alias("activity_rule_id")).alias("activity"))
    coupons = table_events(trade, "order_detail_coupon", ("c",)).select(
        after("order_detail_id").alias("id"), *_places(), F.struct(after("coupon_id").alias("coupon_id")).alias("coupon"))
    return activities.unionByName(coupons, allowMissingColumns=True).filter(F.col("id").isNotNull())


def _so_far(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _latest(value: str, window: Window) -> Column:
    """The value with the largest position so far."""
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.col("position"))).over(window)


def lines_with_orders(events: DataFrame) -> DataFrame:
    """``id, at, rank, core``: each line with its order after each event that touches both, once both are there."""
    is_line = F.col("line").isNotNull()
    lines = events.filter(is_line)
    orders = events.filter(~is_line).drop("id").join(lines.select("order_id", "id").distinct(), "order_id")
    window = _so_far("order_id", "id")
    line_at = F.max(F.when(is_line, F.col("position"))).over(window)
    order_at = F.max(F.when(~is_line, F.col("position"))).over(window)
    states = lines.unionByName(orders).select(
        "id", "order_id", "at", F.struct(line_at.alias("line"), order_at.alias("order")).alias("rank"),
        _latest("line", window).alias("line"), _latest("customer", window).alias("customer"))
    return states.filter(F.col("line").isNotNull() & F.col("customer").isNotNull()).select(
        "id", "at", "rank", F.struct("order_id", "line", "customer").alias("core"))


def signed_changes(events: DataFrame) -> DataFrame:
    """``at, change_seq, id, sign`` and the line's columns, from its ``core``, ``activity`` and ``coupon`` events."""
    window = _so_far("id")
    states = events.select("id", "at", F.max_by("core", "rank").over(window).alias("core"),
                           _latest("activity", window).alias("activity"), _latest("coupon", window).alias("coupon"))
    core = F.struct("id", "core.order_id", "core.line.*", "core.customer.*", "activity.*", "coupon.*")
    rows = states.select("id", "at", F.when(F.col("core").isNotNull(), core).alias("new"))
    rows = rows.withColumn("old", F.lag("new").over(Window.partitionBy("id").orderBy("at")))
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")))
    return rows.filter(~F.col("new").eqNullSafe(F.col("old"))).select("at", F.inline(signed)).filter(F.col("row").isNotNull()).select(
        "at", F.col("at.seq").alias("change_seq"), "row.id", "sign", *[f"row.{c}" for c in LINE_COLUMNS if c != "id"])


def _with_earlier(spark: SparkSession, root: str, key: str, events: DataFrame, batch_id: int) -> DataFrame:
    """Add a batch's events to the store at ``root``; returns all events so far of the keys in the batch."""
    store = VersionedTable(spark, root, "bucket")
    events = events.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("string")).checkpoint()
    buckets = [r.bucket for r in events.select("bucket").distinct().collect()]
    if store.version() < batch_id:  # else the batch runs again, and its events are there already
        earlier = store.read(buckets)
        whole = events if earlier is None else earlier.unionByName(events)
        store.publish(whole.repartition("bucket"), batch_id, buckets)  # one file for each bucket, not for each task and bucket
    whole = store.read(buckets)
    return events.drop("bucket") if whole is None else whole.drop("bucket").join(events.select(key).distinct(), key, "left_semi")


def change_batch(spark: SparkSession, output: str, state: str, batch: DataFrame, batch_id: int) -> None:
    """Publish the changes that a batch makes. A batch that runs again writes the same rows to the same folder."""
    trade = batch.withColumn("batch", F.lit(batch_id).cast("long"))
    cores = lines_with_orders(_with_earlier(spark, f"{state}/orders", "order_id", order_events(trade), batch_id))
    new = F.col("at.batch") == batch_id
    events = cores.filter(new).unionByName(extra_events(trade), allowMissingColumns=True)
    changes = signed_changes(_with_earlier(spark, f"{state}/lines", "id", events, batch_id))
    changes.filter(new).drop("at").write.mode("overwrite").parquet(f"{output}/batch={batch_id}")


def run_line_changes(spark: SparkSession, changes: DataFrame, output: str, state: str, checkpoint: str) -> None:
    """Publish the signed changes of all order lines from the shop's change stream."""
    checkpoint_root(spark)
    writer = changes.writeStream.foreachBatch(lambda df, batch_id: change_batch(spark, output, state, df, batch_id))
    run_until_caught_up(writer, checkpoint)


def read_line_changes(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("batch")


def lines_from_changes(changes: DataFrame) -> DataFrame:
    """The order lines that the change rows add up to."""
    return changes.groupBy(*LINE_COLUMNS).agg(F.sum("sign").alias("times")).filter("times > 0").select(*LINE_COLUMNS)
