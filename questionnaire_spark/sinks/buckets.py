"""Tables whose rows lie in buckets by a key, and whose versions rewrite single buckets.

``<root>/v=<n>/bucket=<b>`` holds what version n wrote of bucket b; all other buckets
stay where an earlier version left them. A manifest in each version names the newest
place of every bucket, so opening a table costs one small file however many versions
there are, and a change costs the buckets that it touches. A version counts once its
manifest exists. Versions are never rewritten, and older ones stay readable.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questionnaire_spark.sinks.versions import VersionedTable, hadoop_path, path_exists

MANIFEST = "_buckets.json"


class BucketedTable(VersionedTable):
    """A versioned table of ``schema`` in ``buckets`` buckets by the columns ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, buckets: int):
        super().__init__(spark, root)
        self.key, self.schema, self.buckets = key, schema, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(self.buckets)).cast("int")

    def touched(self, *rows: DataFrame) -> list[int]:
        """The buckets in which the rows' keys lie: at most as many as the table has."""
        found = None
        for df in rows:
            own = df.select(self.bucket().alias("b"))
            found = own if found is None else found.union(own)
        return sorted(r.b for r in found.distinct().collect())

    def is_complete(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.version_path(version)}/{MANIFEST}")

    def places(self, version: int | None) -> dict[int, int]:
        """For each bucket that holds rows, the version that wrote it last."""
        if version is None:
            return {}
        place, system = hadoop_path(self.spark, f"{self.version_path(version)}/{MANIFEST}")
        stream = system.open(place)
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        found = json.loads(text)
        if found["buckets"] != self.buckets:
            raise ValueError(f"{self.root} has {found['buckets']} buckets, not {self.buckets}")
        return {int(b): v for b, v in found["places"].items()}

    def read(self, version: int | None = None, schema=None, buckets: list[int] | None = None
             ) -> DataFrame:
        """The rows of a version (by default the newest), or only those of some buckets."""
        version = self.current_version() if version is None else version
        paths = [f"{self.version_path(v)}/bucket={b}" for b, v in self.places(version).items()
                 if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def read_before(self, version: int, buckets: list[int]) -> DataFrame:
        """The rows of some buckets as they were before ``version``."""
        last = self.latest_before(version)
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.read(last, buckets=buckets)

    def rewrite(self, df: DataFrame, version: int, buckets: list[int]) -> None:
        """Replace ``buckets`` by the rows of ``df``, which must all lie in them."""
        if self.is_complete(version):
            return
        places = {b: v for b, v in self.places(self.latest_before(version)).items()
                  if b not in buckets}
        if buckets:
            (df.withColumn("bucket", self.bucket()).repartition(len(buckets), "bucket")
             .write.mode("overwrite").partitionBy("bucket").parquet(self.version_path(version)))
            folder, system = hadoop_path(self.spark, self.version_path(version))
            names = [s.getPath().getName() for s in system.listStatus(folder)]
            places |= {int(n.removeprefix("bucket=")): version for n in names
                       if n.startswith("bucket=")}
        self._commit(version, places)

    def _commit(self, version: int, places: dict[int, int]) -> None:
        place, system = hadoop_path(self.spark, f"{self.version_path(version)}/{MANIFEST}")
        draft, _ = hadoop_path(self.spark, f"{self.version_path(version)}/{MANIFEST}.draft")
        stream = system.create(draft, True)
        try:
            stream.write(json.dumps({"buckets": self.buckets, "places": places}).encode())
        finally:
            stream.close()
        if not system.rename(draft, place):
            raise OSError(f"could not complete version {version} of {self.root}")
