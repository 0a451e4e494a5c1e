"""Row identity and stored intermediate tables, shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.session import checkpoint_root, job_folder, ship_package

#: Together they name one row of a table, also where its own ids are null or repeated.
ROW = ["row_file_", "row_no_"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def identified(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns (default: all) with the columns of ``ROW`` before them.

    A table read from files is identified by file and position, which stay the same in
    every later read. Any other frame gets running numbers, kept by a checkpoint.
    """
    kept = [F.col(f"`{c}`") for c in columns or df.columns]
    try:
        return df.select(F.xxhash64("_metadata.file_path").alias(ROW[0]),
                         F.col("_metadata.row_index").alias(ROW[1]), *kept)
    except AnalysisException:
        checkpoint_root(df.sparkSession)
        return df.select(F.lit(0).cast("long").alias(ROW[0]),
                         F.monotonically_increasing_id().alias(ROW[1]), *kept).checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared job folder and read it back.

    Later stages then survive lost executors without recomputing it, and the planner knows
    its size: it broadcasts the table only below the session's threshold.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_ready(df: DataFrame) -> DataFrame:
    """Make this package importable for the Python workers that will run over ``df``."""
    ship_package(df.sparkSession)
    return df


def without(df: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, with its columns, but for those that ``dropped`` names by ``ROW``."""
    return identified(df).join(stored(dropped.select(*ROW), name), ROW, "left_anti").drop(*ROW)
