"""Reading export archives and raw files straight from storage.

A ZIP file ends with a directory of its entries, so single entries can be read without the
rest. A first pass reads only these directories and deals out each archive in runs of
entries of bounded size; a second one reads the runs, each entry by its place in the file.
Several tasks thus share a large archive, entries that are not wanted are never read, and a
task holds one entry at a time. No archive's bytes pass through the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questionnaire_spark.session import new_run_dir
from questionnaire_spark.sinks.filesystem import file_system
from questionnaire_spark.sinks.versions import VersionedTable

#: Unpacked bytes of the entries that one task reads in a row.
RUN_BYTES = 64 << 20

RUNS = "path string, archive string, first int, last int, size bigint, error string"
MEMBERS = ("archive string, member string, member_pos int, modified_at timestamp, content binary, "
           "error string")
LANDED = ("export_id bigint, archive string, member string, member_pos int, modified_at timestamp, "
          "content binary")
UNREADABLE = (zipfile.BadZipFile, OSError, EOFError, RuntimeError, NotImplementedError, ValueError)


def _open(path: str) -> zipfile.ZipFile:
    system, place = file_system(path)
    return zipfile.ZipFile(system.open_input_file(place))


def _runs(wanted: re.Pattern | None, run_bytes: int):
    """For each archive, runs of its wanted entries (first, last, unpacked bytes), or why it
    cannot be read."""
    def runs_of(path: str) -> Iterator[tuple[int | None, int | None, int, str | None]]:
        try:
            with _open(path) as archive:
                first, size = None, 0
                for k, entry in enumerate(archive.infolist()):
                    keep = wanted is None or wanted.search(entry.filename)
                    if first is not None and (not keep or size + entry.file_size > run_bytes):
                        yield first, k - 1, size, None
                        first, size = None, 0
                    if keep:
                        first = k if first is None else first
                        size += entry.file_size
                if first is not None:
                    yield first, len(archive.infolist()) - 1, size, None
        except UNREADABLE as error:
            yield None, None, 0, f"{type(error).__name__}: {error}"

    def scan(batches):
        for batch in batches:
            rows = [{"path": r["path"], "archive": r["archive"], "first": a, "last": b, "size": n,
                     "error": e} for r in batch.to_pylist() for a, b, n, e in runs_of(r["path"])]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("path", pa.string()), ("archive", pa.string()), ("first", pa.int32()),
                 ("last", pa.int32()), ("size", pa.int64()), ("error", pa.string())]))
    return scan


def _stamp(entry: zipfile.ZipInfo) -> dt.datetime | None:
    try:
        return dt.datetime(*entry.date_time, tzinfo=dt.timezone.utc)
    except ValueError:  # archives may hold dates such as the 0th of a month
        return None


def _entries(batches):
    schema = pa.schema([("archive", pa.string()), ("member", pa.string()),
                        ("member_pos", pa.int32()), ("modified_at", pa.timestamp("us", tz="UTC")),
                        ("content", pa.binary()), ("error", pa.string())])

    def row(archive, **found):
        return pa.RecordBatch.from_pylist([{"archive": archive} | found], schema)

    for batch in batches:
        for run in batch.to_pylist():
            if run["error"] is not None:
                yield row(run["archive"], error=run["error"])
                continue
            try:
                with _open(run["path"]) as archive:
                    for k in range(run["first"], run["last"] + 1):
                        entry = archive.infolist()[k]
                        yield row(run["archive"], member=entry.filename, member_pos=k,
                                  modified_at=_stamp(entry), content=archive.read(entry))
            except UNREADABLE as error:
                yield row(run["archive"], error=f"{type(error).__name__}: {error}")


def archive_files(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Path and file name of every archive under ``path``; nothing is read of them."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path)
            .select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("archive")))


def archive_entries(files: DataFrame, names: str | None = None, run_bytes: int = RUN_BYTES
                    ) -> DataFrame:
    """The entries of ``files`` (path, archive) whose names match the pattern ``names``.

    An archive that cannot be read, wholly or in part, has a row with the ``error`` and no
    member. Entries keep their place in the archive's directory as ``member_pos``.
    """
    folder = new_run_dir(files.sparkSession, "archive-runs")
    (files.mapInArrow(_runs(names and re.compile(names), run_bytes), RUNS).write.parquet(folder))
    runs = files.sparkSession.read.schema(RUNS).parquet(folder)
    # runs are short rows that stand for much content, so Spark cannot size their partitions
    size = runs.agg(F.sum("size")).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, -(-size // run_bytes))
    return runs.repartition(tasks, "path", "first").mapInArrow(_entries, MEMBERS)


def read_archives(spark: SparkSession, path: str, export_ids: DataFrame, glob: str = "*.zip",
                  names: str | None = None) -> DataFrame:
    """Members of every ZIP file under ``path`` as export_members rows.

    ``export_ids`` maps file names (column ``archive``) to ``export_id``: the order of
    archives must be explicit, never the listing order. Files without a mapping are left
    out. An archive that cannot be read fails the job; :func:`land_archives` sets it aside.
    """
    files = archive_files(spark, path, glob).join(export_ids.select("archive"), "archive",
                                                  "left_semi").select("path", "archive")
    entries = archive_entries(files, names).join(
        export_ids.select("archive", "export_id"), "archive")
    whole = F.when(F.col("error").isNull(), F.col("member")).otherwise(F.raise_error(
        F.concat("archive", F.lit(": "), "error")).cast("string"))
    return entries.withColumn("member", whole).where(~F.col("member").endswith("/")).select(
        "export_id", "archive", "member", "member_pos", "modified_at", "content")


class Landing:
    """Archives landed so far (``members``) and those set aside (``quarantine``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.members = VersionedTable(spark, f"{root}/members")
        self.quarantine = VersionedTable(spark, f"{root}/quarantine")

    def landed(self) -> DataFrame:
        found = self.members.read_versions(self.members.versions(), schema=LANDED)
        return found if found is not None else self.spark.createDataFrame([], LANDED)


def land_archives(landing: Landing, path: str, glob: str = "*.zip") -> DataFrame:
    """Land every archive under ``path`` that was not landed before; returns all landed members.

    The number at the beginning of a file's name is its export_id, without which the
    archive is set aside. So is one that is damaged anywhere: all its entries are read
    before any of them counts. It is tried again in the next run. An archive is known by
    its file name.
    """
    spark = landing.spark
    files = archive_files(spark, path, glob).join(
        landing.landed().select("archive").distinct(), "archive", "left_anti")
    folder = new_run_dir(spark, "archive-entries")
    archive_entries(files.select("path", "archive")).write.parquet(folder)
    number = F.regexp_extract("archive", r"^([0-9]+)", 1).try_cast("bigint")
    entries = spark.read.schema(MEMBERS).parquet(folder).withColumn("export_id", number)
    bad = (entries.where("error is not null or export_id is null").groupBy("archive")
           .agg(F.coalesce(F.min("error"), F.lit("no number in the file name")).alias("error")))
    good = entries.join(bad.select("archive"), "archive", "left_anti")
    if not entries.select("archive").isEmpty():
        landing.quarantine.append_version(bad)
        landing.members.append_version(good.select(
            "export_id", "archive", "member", "member_pos", "modified_at", "content"))
    return landing.landed()


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Each file under ``path`` read whole as text, with its path; nothing is parsed."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))
