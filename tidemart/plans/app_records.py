"""The parsed app log: from the raw log, or landed once for all jobs.

Most jobs over the app log begin alike: they drop copies, parse each record and repair the
new-visitor flag. ``land_records`` does this once and writes an ``app_log`` table that holds the raw
log and its parsed fields, in folders by kind of record and day of arrival. Jobs find the parsed
fields there by themselves, and read only the kinds and columns that they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.logs import FIELDS, KIND, log_records, record_kind, repaired_records
from tidemart.session import use_warehouse_clock
from tidemart.sources.tables import APP_LOG_SCHEMA, has_column, read_app_log, table_path

RECORD_SCHEMA = ", ".join([APP_LOG_SCHEMA, "is_object boolean", "ts bigint", *[f"{name} {kind}" for name, kind in FIELDS.items()],
                           "mid string", "sent_is_new string", f"{KIND} string", "day date"])


def land_records(spark: SparkSession, folder: str, path: str) -> None:
    """Write the app log of ``folder`` with its parsed fields to ``path``, which must not exist yet.

    Records without a value are kept, as kind ``empty``. Rebalancing writes few files for a small
    day and splits a large one over many tasks.
    """
    use_warehouse_clock(spark)
    logs = read_app_log(spark, folder)
    empty = logs.filter(F.col("value").isNull()).select("seq", "record_time").distinct().withColumn(KIND, F.lit("empty"))
    records = repaired_records(logs).withColumn(KIND, record_kind()).unionByName(empty, allowMissingColumns=True)
    records.withColumn("day", F.to_date("record_time")).hint("rebalance", KIND, "day").write.partitionBy(KIND, "day").parquet(path)


def _landed(spark: SparkSession, folder: str) -> DataFrame | None:
    """The landed records, repaired; None if the folder has the raw log only."""
    use_warehouse_clock(spark)
    path = table_path(folder, "app_log")
    if not has_column(spark, path, KIND):
        return None
    return spark.read.schema(RECORD_SCHEMA).parquet(path).filter(F.col(KIND) != "empty")


def records_of(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct, parsed records with the new-visitor flag as it was sent."""
    landed = _landed(spark, folder)
    if landed is None:
        return log_records(read_app_log(spark, folder))
    common, sent = F.col("common"), F.col("sent_is_new")
    as_sent = F.transform_values(common, lambda k, v: F.when(k == "is_new", sent).otherwise(v))
    return landed.withColumn("common", F.when(common["is_new"].eqNullSafe(sent), common).otherwise(as_sent))


def repaired_records_of(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct, parsed records with the new-visitor flag repaired, and as sent in ``sent_is_new``."""
    landed = _landed(spark, folder)
    return repaired_records(read_app_log(spark, folder)) if landed is None else landed
