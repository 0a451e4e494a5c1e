"""Intermediate tables kept in the shared job folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemart.session import job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder of the job and read it back.

    Later stages then don't compute it again when executors are lost, and the planner knows
    its size: joins broadcast it only below the session's threshold and can split hot keys.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
