"""Landing archive members on shared storage: unpacking and mirroring by name.

Unpacking writes real files, so it runs in executor Python workers over
Arrow batches (``mapInArrow``): each task writes only the members of its own
partition, straight from the rows it already holds. The Spark driver never sees
a byte of content. Mirroring is a keyed table of members (one row per name)
kept as versions of a Parquet table, so it needs no Python at all.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas
from questionnaire_spark.session import checkpoint_root, new_run_dir
from questionnaire_spark.sinks.filesystem import file_system
from questionnaire_spark.sinks.versions import VersionedTable

UNPACK_RESULT = ("export_id bigint, member_pos int, member string, accepted boolean, "
                 "path string, n_bytes bigint")


def unpack_path(archive, member):
    """Target path, relative to the unpack root: archive name without '.zip', then the member."""
    folder = F.regexp_replace(archive, r"\.zip$", "")
    return F.concat(folder, F.lit("/"), member)


def _writer(root: str):
    def write_batches(batches):
        system, base = file_system(root)
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            winners = batch.column("winner").to_pylist()
            for rel, data, win in zip(paths, contents, winners):
                if rel is None or not win:
                    continue
                target = f"{base}/{rel}"
                system.create_dir(target.rsplit("/", 1)[0], recursive=True)
                # write beside the target, then rename: readers never see half a file
                tmp = f"{target}.{uuid.uuid4().hex}.part"
                with system.open_output_stream(tmp, compression=None) as out:
                    out.write(data)
                system.move(tmp, target)
            yield pa.RecordBatch.from_pydict(
                {n: batch.column(n) for n in ("export_id", "member_pos", "member", "accepted",
                                              "path", "n_bytes")})
    return write_batches


def unpack_archives(members: DataFrame, root: str) -> DataFrame:
    """Write every safe member to ``root/<archive without .zip>/<member>``; report each.

    Unsafe names (absolute, or with a '..' segment) are refused and never
    written. When one archive holds a name twice, only the higher
    member_pos is written, so exactly one task writes each file and a rerun
    reproduces the same tree. Runs eagerly and returns the report.
    """
    safe = ~qf.unsafe_member_name(F.col("member"))
    keyed = members.select(
        "export_id", "archive", "member", "member_pos", "content",
        safe.alias("accepted"),
        F.when(safe, unpack_path(F.col("archive"), F.col("member"))).alias("path"),
        F.octet_length("content").cast("bigint").alias("n_bytes"))
    # paths that occur twice, from names alone; stored, so that their usually small size is
    # known to the planner and content need not be shuffled to meet them
    repeated = new_run_dir(members.sparkSession, "repeated-paths")
    (keyed.where("accepted").groupBy("path")
     .agg(F.max(F.struct("export_id", "member_pos")).alias("last"), F.count("path").alias("n"))
     .where("n > 1").select("path", "last").write.parquet(repeated))
    last = members.sparkSession.read.parquet(repeated)
    flagged = keyed.join(last, "path", "left").withColumn("winner", F.coalesce(
        F.struct("export_id", "member_pos") == F.col("last"), F.lit(True)))
    report = flagged.mapInArrow(_writer(root), UNPACK_RESULT)
    # run the writes exactly once and keep the small report, cut from its lineage
    checkpoint_root(report.sparkSession)
    return report.checkpoint(eager=True)


MIRROR_COLUMNS = ("member", "export_id", "member_pos", "n_bytes", "content")


def mirror_candidates(members: DataFrame) -> DataFrame:
    """Members that are mirrored: every name except exactly 'projects.json'."""
    return (members.where(F.col("member") != F.lit(schemas.PROJECT_LIST_SUFFIX))
            .select("member", "export_id", "member_pos",
                    F.octet_length("content").cast("bigint").alias("n_bytes"), "content"))


def mirror_winners(candidates: DataFrame) -> DataFrame:
    """Per member name, the row written last: highest (export_id, member_pos).

    The winner is found on keys alone and joined back, so content crosses
    the network at most once (and not at all when AQE broadcasts the keys).
    """
    keys = (candidates.groupBy("member")
            .agg(F.max(F.struct("export_id", "member_pos")).alias("w"))
            .select(F.col("w.export_id").alias("export_id"),
                    F.col("w.member_pos").alias("member_pos"), "member"))
    return candidates.join(keys, ["member", "export_id", "member_pos"], "left_semi")


MIRROR_SCHEMA = "member string, export_id bigint, member_pos int, n_bytes bigint, content binary"


def mirror_log(table: VersionedTable) -> DataFrame:
    """Every member version ever mirrored (all complete versions of the log)."""
    log = table.read_versions(table.versions(), schema=MIRROR_SCHEMA)
    return log if log is not None else table.spark.createDataFrame([], MIRROR_SCHEMA)


def mirror_members(members: DataFrame, table: VersionedTable) -> DataFrame:
    """Mirror members by name into an append-only log; later archives win per name.

    Each run appends, as one new version, only the members the log does not
    hold yet (matched on export_id and member_pos), so a rerun writes
    nothing and the bytes written per run are those of new members only.
    The current copy of a name is its winner over the log, resolved on keys
    (:func:`mirror_winners`); :func:`mirrored_content` joins the bytes back.
    Write errors propagate. Returns one row per name: the winner's keys and size.
    """
    incoming = mirror_candidates(members)
    if table.versions():
        incoming = incoming.join(mirror_log(table).select("export_id", "member_pos"),
                                 ["export_id", "member_pos"], "left_anti")
    if not incoming.isEmpty():
        table.append_version(incoming.select(*MIRROR_COLUMNS))
    return current_mirror(table)


def current_mirror(table: VersionedTable) -> DataFrame:
    """Per mirrored name, the winning (export_id, member_pos) and its size; no content read."""
    log = mirror_log(table)
    keys = log.select("member", "export_id", "member_pos", "n_bytes")
    best = (keys.groupBy("member")
            .agg(F.max(F.struct("export_id", "member_pos", "n_bytes")).alias("w")))
    return best.select("member", "w.export_id", "w.member_pos", "w.n_bytes")


def mirrored_content(table: VersionedTable) -> DataFrame:
    """The winners' bytes: one row per name with its content, also if a member was logged twice."""
    return mirror_winners(mirror_log(table)).dropDuplicates(["member"])
