"""Operators over change events (``before``, ``after``, ``source``, ``op``, ``ts_ms``).

``source['ts_ms']`` is the database change time and orders versions of a row;
the envelope ``ts_ms`` is the capture time. ``seq`` (the topic offset) breaks
ties, so every "latest version" choice below is total and deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.times import number_ms
from tidemart.functions.values import order_key

CHANGE_OPS = ("c", "u", "d", "r")


def source_db() -> Column:
    return F.col("source")["db"]


def source_table() -> Column:
    return F.col("source")["table"]


def source_ms() -> Column:
    """Database change time as a number."""
    return number_ms(F.col("source")["ts_ms"])


def row_image() -> Column:
    """The row a change is about: ``before`` for a delete, else ``after``."""
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def table_filter(changes: DataFrame, tables: list[str]) -> Column:
    """Events of the given source tables.

    Filters on ``table_name`` when the frame has it (the partition column of a
    change log landed by table, so the scan is pruned), else on ``source['table']``.
    """
    col = F.col("table_name") if "table_name" in changes.columns else source_table()
    return col.isin(*tables)


def table_events(changes: DataFrame, table: str, ops: tuple[str, ...] | None = None) -> DataFrame:
    """Events of one source table, optionally of some operations only.

    Adds ``sts`` (the database change time as a number).
    """
    cond = table_filter(changes, [table])
    if ops is not None:
        cond = cond & F.col("op").isin(*ops)
    return changes.filter(cond).withColumn("sts", source_ms())


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` tuple.

    Expressed as an aggregate (``max_by`` of the whole row) so that map-side
    partial aggregation absorbs hot keys instead of sorting them in one task.
    """
    cols = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*cols), order_key(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def canonical_map(m: Column) -> Column:
    """A groupable, order-free form of a map: its entries sorted by key."""
    return F.array_sort(F.map_entries(m))


def changed_from_to(column: str, old: str | None, new: str) -> Column:
    """Updates that move ``column`` to ``new`` from ``old`` (or from any non-null when ``old`` is None)."""
    before = F.col("before")[column]
    cond = (F.col("op") == "u") & (F.col("after")[column] == F.lit(new))
    if old is None:
        return cond & before.isNotNull()
    return cond & (before == F.lit(old))
