"""Sinks: where job results go.

``write_table`` never replaces what is there: a path that exists is an error, so a job run twice
by mistake leaves the first result as it is. ``replace_table`` publishes a new version of a whole
table, such as a word list that is loaded again; readers see the old version until the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.streaming.versions import VersionedTable


def write_table(df: DataFrame, path: str, fmt: str = "parquet", route_column: str | None = None) -> None:
    """A whole result as Parquet or JSON lines, in one folder for each value of ``route_column`` if given."""
    writer = df.write.partitionBy(route_column) if route_column else df.write
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.parquet(path)


def replace_table(df: DataFrame, root: str) -> None:
    """Make ``df`` the whole content of the versioned table under ``root``, which is created if need be."""
    table = VersionedTable(df.sparkSession, root, "part")
    table.publish(df.withColumn("part", F.lit("all")), table.version() + 1, ["all"])


def read_replaced_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of a table written by ``replace_table``; None if it is empty."""
    rows = VersionedTable(spark, root, "part").read()
    return None if rows is None else rows.drop("part")


def upsert_records(df: DataFrame, key: str) -> DataFrame:
    """A fact table as records of an upsert topic: ``key``, and the whole row as JSON in ``value``."""
    return df.select(F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def upsert_view(records: DataFrame, key: str, value_columns: list[str], order: list[str]) -> DataFrame:
    """The table behind an upsert topic: per key the latest record, deleted keys removed.

    A record whose value columns are all null is a tombstone.
    """
    latest = records.groupBy(key).agg(F.max_by(F.struct(*value_columns), F.struct(*order)).alias("v"))
    live = F.coalesce(*[F.col("v")[c].cast("string") for c in value_columns]).isNotNull()
    return latest.filter(live).select(key, "v.*")


def land_changes_by_table(changes: DataFrame, path: str) -> None:
    """Land a change log partitioned by source table, so jobs scan only their tables."""
    write_table(changes.withColumn("table_name", F.col("source")["table"]), path, route_column="table_name")
