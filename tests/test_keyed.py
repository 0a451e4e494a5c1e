"""Stored dimensions give the rows of the maintained ones, and reads by key touch few of them."""

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.conftest import sf_folder
from tidemart.plans.dimensions import final_dimensions
from tidemart.sources.keyed import rows_by_keys, store_dimensions, stored_dimensions


def rows_scanned(df):
    """How many rows the scan of a finished query handed on."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_lookup_reads_few_pages(spark, tmp_path):
    total, path = 200_000, str(tmp_path / "dims")
    row = F.create_map(F.lit("name"), F.concat(F.lit("n"), F.col("id")))
    store_dimensions(spark.range(total).select(F.lit("dim_user_info").alias("sink_table"), F.format_string("%08d", "id").alias("row_key"),
                                               row.alias("cells")), path)
    keys = [f"{i:08d}" for i in range(0, total, total // 20)]
    found = rows_by_keys(spark, path, "dim_user_info", [*keys, "absent", None, keys[0]])
    assert {r.row_key: r.cells["name"] for r in found.collect()} == {k: f"n{int(k)}" for k in keys}
    assert rows_scanned(found) <= total * 0.15
    assert rows_by_keys(spark, path, "dim_user_info", []).count() == rows_by_keys(spark, path, "none", keys).count() == 0


def test_stored_dimensions_equal_the_fold(spark, tmp_path):
    for sf in ("sf0.001", "odd"):
        dims = final_dimensions(spark, sf_folder(sf))
        store_dimensions(dims, str(tmp_path / sf))
        assert rows_of_spark(stored_dimensions(spark, str(tmp_path / sf))) == rows_of_spark(dims)
