"""Readers for the warehouse's raw inputs.

Each input is a Parquet table inside one folder. Schemas are declared, never
inferred, so column pruning and filter pushdown reach the scan.

- ``app_log``: the app log topic as landed (``seq``, ``record_time``, ``value``).
- ``trade_changes`` / ``catalog_changes`` / ``config_changes``: change events
  with ``before``/``after``/``source`` maps, ``op`` and capture time ``ts_ms``.
- ``word_files``: word-list files (``path``, ``modified``, ``content``).
- ``user_profile``: profile forms, one row per edit; ``device_sync``: readings of scales and watches.
- ``category_weight``: how strongly a product category speaks for an age band or kind of user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APP_LOG_SCHEMA = "seq bigint, record_time timestamp, value string"
CHANGE_SCHEMA = ("seq bigint, before map<string,string>, after map<string,string>, "
                 "source map<string,string>, op string, ts_ms bigint")
WORD_FILES_SCHEMA = "path string, modified timestamp, content string"
PROFILE_SCHEMA = ("seq bigint, user_id string, birth_year int, gender string, height decimal(6,2), weight decimal(6,2), "
                  "birthday date")
READING_SCHEMA = "seq bigint, user_id string, device_type string, sync_time timestamp, height decimal(6,2), weight decimal(6,2)"
WEIGHT_SCHEMA = ("category_id string, age_18_24 decimal(4,2), age_25_29 decimal(4,2), age_30_34 decimal(4,2), "
                 "age_35_39 decimal(4,2), age_40_49 decimal(4,2), age_50_up decimal(4,2), female decimal(4,2), "
                 "male decimal(4,2), family decimal(4,2)")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_app_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(APP_LOG_SCHEMA).parquet(table_path(folder, "app_log"))


TABLE_PARTITION = "table_name"
_COLUMNS: dict[str, list[str]] = {}


def has_column(spark: SparkSession, path: str, column: str) -> bool:
    """Whether a table was landed with a column that its raw form lacks (looked up once per path)."""
    if path not in _COLUMNS:
        _COLUMNS[path] = spark.read.parquet(path).columns
    return column in _COLUMNS[path]


def read_changes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One change table (``trade_changes``, ``catalog_changes`` or ``config_changes``).

    The result has a ``table_name`` column. When the change log is landed
    partitioned by ``table_name`` (see ``sinks.land_changes_by_table``), it is
    the partition column, so a job's filter on its source tables prunes the
    scan to those partitions; otherwise it is ``source['table']``.
    """
    path = table_path(folder, name)
    if has_column(spark, path, TABLE_PARTITION):
        return spark.read.schema(f"{CHANGE_SCHEMA}, {TABLE_PARTITION} string").parquet(path)
    df = spark.read.schema(CHANGE_SCHEMA).parquet(path)
    return df.withColumn(TABLE_PARTITION, F.col("source")["table"])


def read_trade_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_changes(spark, folder, "trade_changes")


def read_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_changes(spark, folder, "catalog_changes")


def read_config_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_changes(spark, folder, "config_changes")


def read_shop_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The whole shop change log: trade and catalog events in one frame."""
    return read_trade_changes(spark, folder).unionByName(read_catalog_changes(spark, folder))


def read_word_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(WORD_FILES_SCHEMA).parquet(table_path(folder, "word_files"))


def read_profile_forms(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).parquet(table_path(folder, "user_profile"))


def read_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(READING_SCHEMA).parquet(table_path(folder, "device_sync"))


def read_category_weights(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(WEIGHT_SCHEMA).parquet(table_path(folder, "category_weight"))
