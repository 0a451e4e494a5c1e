"""Distinct counts that can be added up: one small sketch per day answers for any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets of a sketch, as a power of two: a standard error of about 0.8%, in 16 KB at most.
PRECISION = 14


def daily_sketches(rows: DataFrame, day: str, value: str) -> DataFrame:
    """``day`` and a ``sketch`` of the distinct values of each day; its size doesn't depend on how many there are."""
    return rows.groupBy(day).agg(F.hll_sketch_agg(value, PRECISION).alias("sketch"))


def distinct_in(sketches: DataFrame, ranges: DataFrame, day: str) -> DataFrame:
    """Add to ``ranges`` (``first_day`` and ``last_day``, both included) the ``estimate`` of distinct values.

    Only the sketches are read. A value of several days counts once. Ranges without any day are left out.
    """
    days = ranges.withColumn(day, F.explode(F.sequence("first_day", "last_day")))
    return days.join(sketches, day).groupBy(*ranges.columns).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("estimate"))
