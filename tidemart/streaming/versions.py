"""Tables that are published as whole versions.

Streaming jobs rewrite parts of a stored table with each batch. A part that is overwritten in
place is gone for a moment, and for good if the job dies in that moment. Here nothing is
overwritten: each batch writes the parts that it changes to a folder of its own, and then one
small file that names the folder in which each part now stands. Until that file is in place,
readers, and the batch when it is run again, see the version before.

Folders of earlier versions are left in place; those that no reader needs can be removed by age.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A table under ``root``, in parts by the text column ``part``."""

    def __init__(self, spark: SparkSession, root: str, part: str):
        self.spark, self.root, self.part = spark, root.rstrip("/"), part

    def _places(self) -> tuple[int, dict[str, int]]:
        """The current version (-1: none) and, for each part, the version whose folder holds it."""
        try:
            versions = self.spark.read.schema("part string, place long, version long").parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # anything else would restart from nothing
                raise
            return -1, {}
        last = versions.agg(F.max("version")).first()[0]
        if last is None:
            return -1, {}
        return last, {r.part: r.place for r in versions.filter(F.col("version") == last).collect() if r.part is not None}

    def version(self) -> int:
        return self._places()[0]

    def parts(self) -> list[str]:
        return sorted(self._places()[1])

    def read(self, parts: list[str] | None = None) -> DataFrame | None:
        """The current version, or the given parts of it; None if they hold nothing."""
        places = {p: v for p, v in self._places()[1].items() if parts is None or p in parts}
        if not places:
            return None
        folders = [f"{self.root}/data/place={v}" for v in sorted(set(places.values()))]
        data = self.spark.read.option("basePath", f"{self.root}/data").parquet(*folders)
        current = self.spark.createDataFrame(list(places.items()), f"`{self.part}` string, place long")
        return data.withColumn(self.part, F.col(self.part).cast("string")).withColumn("place", F.col("place").cast("long")).join(
            F.broadcast(current), [self.part, "place"], "left_semi").drop("place")  # one row for each part

    def publish(self, rows: DataFrame, version: int, replaced: list[str], dropped: list[str] | None = None) -> None:
        """Make ``rows`` the content of the parts ``replaced``, leave out those ``dropped``, and keep all others."""
        places = {p: v for p, v in self._places()[1].items() if p not in {*replaced, *(dropped or [])}}
        rows.write.mode("overwrite").partitionBy(self.part).parquet(f"{self.root}/data/place={version}")
        filled = [r[0] for r in rows.select(self.part).distinct().collect()]
        self._switch(places | {p: version for p in filled}, version)

    def _switch(self, places: dict[str, int], version: int) -> None:
        """Written by one task as one file, which is moved into place when it is complete."""
        rows = self.spark.createDataFrame(list(places.items()) or [(None, version)], "part string, place long")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/version={version}")
