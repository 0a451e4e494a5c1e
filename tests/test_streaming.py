"""Streams over several micro-batches, with a restart, equal their batch jobs."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F


def land_segments(spark, changes, folder, parts, order=("ts_ms", "seq")):
    """Write a topic as ``parts`` ordered segments (one file each)."""
    ordered = changes.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"seg{i}"))


def test_object_check_parses_the_text_once(spark):
    from tidemart.operators.logs import is_one_object

    texts = {"{}": True, " {\"a\": 1}\n": True, "{} {}": False, "{}, {}": False, "{} x": False, "[{}]": False, "5": False, "": False}
    df = spark.createDataFrame(list(texts.items()), "value string, expected boolean")
    checked = df.select("expected", is_one_object(df.value).alias("one"))
    assert all(r.expected == r.one for r in checked.collect())
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
