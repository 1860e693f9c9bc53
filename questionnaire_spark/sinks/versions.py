"""Versioned Parquet tables on shared storage.

Plain Parquet has no transactional overwrite, and overwriting a path that is
being read fails. A table is therefore a folder of complete versions,
``<root>/v=<n>``; a version counts only once Spark's committer has written
its ``_SUCCESS`` marker, so a job that dies mid-write leaves an incomplete
folder that readers ignore and the next run supersedes. Versions are never
rewritten: writing a version that already exists complete is a no-op, which
makes a replayed streaming batch (same version number) harmless.

Listing goes through the Hadoop FileSystem of the session, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^v=(\d+)$")


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as the session's Hadoop configuration knows them."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


class VersionedTable:
    """A table of immutable, numbered, complete Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def is_complete(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.version_path(version)}/_SUCCESS")

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        p, fs = hadoop_path(self.spark, self.root)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            m = _VERSION_DIR.match(status.getPath().getName())
            if m and status.isDirectory() and self.is_complete(int(m.group(1))):
                found.append(int(m.group(1)))
        return sorted(found)

    def current_version(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def read(self, version: int | None = None, schema=None) -> DataFrame | None:
        """A complete version (the current one by default), or None when there is none."""
        v = self.current_version() if version is None else version
        if v is None or not self.is_complete(v):
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(v))

    def read_versions(self, versions: list[int], schema=None) -> DataFrame | None:
        """The union of the given complete versions, or None when the list is empty."""
        if not versions:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[self.version_path(v) for v in versions])

    def latest_before(self, version: int) -> int | None:
        earlier = [v for v in self.versions() if v < version]
        return earlier[-1] if earlier else None

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as ``version`` unless that version already exists complete.

        A leftover incomplete folder of the same number is replaced. Write
        errors propagate, so a failed write fails the job.
        """
        if self.is_complete(version):
            return version
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        return version

    def append_version(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the version after the current one (single writer)."""
        current = self.current_version()
        return self.write(df, 0 if current is None else current + 1, partition_by)
