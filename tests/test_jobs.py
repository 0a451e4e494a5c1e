"""The command-line runner writes what the jobs return."""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.conftest import sf_folder
from tidemart.jobs import JOBS, main


def test_log_split_writes_one_folder_per_stream(spark, tmp_path):
    out = str(tmp_path / "split")
    main(["dwd_traffic_split", sf_folder("sf0.001"), out])
    written = {r["stream"]: r["count"] for r in spark.read.parquet(out).groupBy("stream").count().collect()}
    assert written == {r["stream"]: r["count"] for r in JOBS["dwd_traffic_split"](spark, sf_folder("sf0.001")).groupBy("stream").count().collect()}
    assert {p.name for p in (tmp_path / "split").glob("stream=*")} == {f"stream={s}" for s in written}
    with pytest.raises(AnalysisException):  # a second run doesn't touch the first result
        main(["dwd_traffic_split", sf_folder("sf0.001"), out])


def test_facts_as_keyed_records(spark, tmp_path):
    main(["dwd_comment", sf_folder("sf0.001"), str(tmp_path / "comments"), "--format", "upsert"])
    records = spark.read.json(str(tmp_path / "comments")).collect()
    expected = {r.id: r.comment_txt for r in JOBS["dwd_comment"](spark, sf_folder("sf0.001")).collect()}
    assert expected and {r.key: json.loads(r.value)["comment_txt"] for r in records} == expected
