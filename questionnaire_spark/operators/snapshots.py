"""Project snapshots: last-record-wins merging, change detection and keyed upserts.

A snapshot holds one row per project id: the last record seen for it, where
"last" is decided by (export_id, record_pos) of the archive's chosen project
list, never by arrival or file order. The keyed store addresses rows by
(PartitionKey, RowKey) = (entity id, project id) as text.

Every merge is a grouped ``max_by`` over an explicit ordering struct: Spark
aggregates partially inside each task before the shuffle, so an id repeated
in every archive (or a hot entity) costs one candidate row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas
from questionnaire_spark.operators import ordering
from questionnaire_spark.operators.records import chosen_project_records

SNAPSHOT_COLUMNS = schemas.SNAPSHOT_COLUMNS
STORE_COLUMNS = schemas.STORE_COLUMNS
STORE_KEYS = list(schemas.STORE_KEYS)


def with_storage_keys(projects: DataFrame) -> DataFrame:
    """Add PartitionKey (entity_id as text) and RowKey (id as text)."""
    return projects.withColumns({
        "PartitionKey": F.col("entity_id").cast("string"),
        "RowKey": F.col("id").cast("string"),
    })


def snapshot_view(df: DataFrame) -> DataFrame:
    return df.select(*SNAPSHOT_COLUMNS)


def last_per_id(records: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """Per id, the whole row that is greatest by ``order`` (nulls in the row kept)."""
    row = F.struct(*keep)
    return (records.groupBy("id").agg(F.max_by(row, F.struct(*order)).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in keep]))


def merge_records(records: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Merge project records into a snapshot, the last record per id winning.

    ``records`` carry export_id and record_pos; ``previous`` is an earlier
    snapshot. Its rows lose to records of the same or a later archive and keep
    their place against an older one that arrives late; rows without an
    export_id lose to any record. The winner's export_id is kept so callers can find the archive holding each
    project's current record.
    """
    fields = [c for c in schemas.PROJECT_COLUMNS]
    tagged = records.select(F.lit(1).alias("_gen"), "export_id", "record_pos", *fields)
    if previous is not None:
        prev = previous.select(
            F.lit(0).alias("_gen"),
            (F.col("export_id") if "export_id" in previous.columns
             else F.lit(None).cast("bigint")).alias("export_id"),
            F.lit(None).cast("int").alias("record_pos"), *fields)
        tagged = prev.unionByName(tagged)
    merged = last_per_id(tagged, ["export_id", "_gen", "record_pos"],
                         ["export_id", "record_pos", *fields])
    return with_storage_keys(merged)


def merge_snapshots(members: DataFrame, previous: DataFrame | None = None,
                    upto_export_id: int | None = None, keep_export_id: bool = False
                    ) -> DataFrame:
    """The project snapshot over every archive's chosen project list.

    ``upto_export_id`` ignores later archives (the snapshot as it stood after
    that export). ``keep_export_id`` adds the winning record's export_id.
    """
    if upto_export_id is not None:
        members = members.where(F.col("export_id") <= F.lit(upto_export_id))
    merged = merge_records(chosen_project_records(members), previous)
    cols = list(SNAPSHOT_COLUMNS) + (["export_id"] if keep_export_id else [])
    return merged.select(*cols)


def typed_store(store: DataFrame) -> DataFrame:
    """Store rows with their date text read as the leading real YYYY-MM-DD."""
    return store.withColumns({
        c: qf.leading_date(F.col(c)) for c in ("created_at", "started_at", "completed_at")
    }).select(*STORE_COLUMNS)


def changed_rows(snapshot: DataFrame, store: DataFrame) -> DataFrame:
    """Snapshot rows with no store row equal in all ten snapshot columns.

    Null equals null, text compares exactly. The anti-join keys are the ten
    columns compared null-safely, which Spark still plans as an equi-join
    (hash or sort-merge, chosen at runtime), never a nested loop. ``store``
    must already have typed dates (:func:`typed_store`).
    """
    left = snapshot_view(snapshot)
    right = store.select(*[F.col(c).alias(f"_s_{c}") for c in SNAPSHOT_COLUMNS])
    cond = qf.null_safe_equal([left[c] for c in SNAPSHOT_COLUMNS],
                              [right[f"_s_{c}"] for c in SNAPSHOT_COLUMNS])
    return left.join(right, cond, "left_anti")


def as_store_rows(changes: DataFrame, write_time: Column | None = None) -> DataFrame:
    """Snapshot-shaped rows as store rows: write time stamped, store-only fields null."""
    ts = write_time if write_time is not None else F.current_timestamp()
    return changes.select(
        "PartitionKey", "RowKey", ts.cast("timestamp").alias("Timestamp"),
        *[c for c in SNAPSHOT_COLUMNS if c not in STORE_KEYS],
        F.lit(None).cast("string").alias("review_flag"),
    ).select(*STORE_COLUMNS)


def upsert(store: DataFrame, changes: DataFrame, keys: list[str] | None = None,
           write_time: Column | None = None) -> DataFrame:
    """Replace whole store rows by key, or insert them; never delete.

    Rows of ``store`` whose key is not among the changes stay as they are;
    every change becomes a full store row. Both sides are shuffled on the
    key once (or the changes broadcast when AQE measures them small).
    """
    keys = keys or STORE_KEYS
    incoming = as_store_rows(changes, write_time)
    kept = store.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming)


def latest_archive_changes(members: DataFrame) -> DataFrame:
    """Snapshot-shaped rows of the newest archive's chosen list, last element per id."""
    names = members.where(F.col("member").endswith(schemas.PROJECT_LIST_SUFFIX))
    newest = names.agg(F.max("export_id").alias("export_id"))
    return merge_snapshots(members.join(newest, "export_id", "left_semi"))


def stale_store_keys(snapshot: DataFrame, store: DataFrame) -> DataFrame:
    """Store rows under a project's RowKey but another PartitionKey than its snapshot row."""
    snap = snapshot.select("RowKey", F.col("PartitionKey").alias("snapshot_partition_key"))
    return (store.select("PartitionKey", "RowKey").join(snap, "RowKey")
            .where(F.col("PartitionKey") != F.col("snapshot_partition_key"))
            .select("PartitionKey", "RowKey", "snapshot_partition_key"))


def _ordered_history(members: DataFrame) -> DataFrame:
    return chosen_project_records(members).select(
        "id", "export_id", "record_pos", "entity_id", "status")


def entity_changes(members: DataFrame) -> DataFrame:
    """Records whose entity_id differs from the previous record of the same id.

    The window is per project id: its size is the number of times the
    project was exported, not the size of any archive.
    """
    w = Window.partitionBy("id").orderBy("export_id", "record_pos")
    h = _ordered_history(members).withColumns({
        "old_entity_id": F.lag("entity_id").over(w),
        "_n": F.row_number().over(w)})
    return (h.where((F.col("_n") > 1) & ~F.col("entity_id").eqNullSafe(F.col("old_entity_id")))
            .select("id", "export_id", "record_pos", "old_entity_id",
                    F.col("entity_id").alias("new_entity_id")))


def project_status_history(members: DataFrame) -> DataFrame:
    """The first record of each id and every record whose status changed.

    Status compares trimmed and case-folded; null differs from any value.
    """
    w = Window.partitionBy("id").orderBy("export_id", "record_pos")
    norm = F.lower(qf.python_trim(F.col("status")))
    h = _ordered_history(members).withColumns({
        "previous_status": F.lag("status").over(w),
        "_prev_norm": F.lag(norm).over(w),
        "_norm": norm,
        "_n": F.row_number().over(w)})
    return (h.where((F.col("_n") == 1) | ~F.col("_norm").eqNullSafe(F.col("_prev_norm")))
            .select("id", "export_id", "record_pos", "status", "previous_status"))


def version_deltas(members: DataFrame) -> DataFrame:
    """The rows each archive changes when archives are applied one at a time.

    Replaying archive by archive in export_id order is computed in one
    pass: per id, an archive's last record is its version of the row, and
    the row changes at an archive when that version differs from the id's
    previous version (or is its first). One row per (id, export_id) that
    changed, with the new snapshot row and ``is_new`` for first sightings.
    The window is per id, bounded by how often a project was exported.
    """
    recs = chosen_project_records(members)
    per_archive = (recs.groupBy("id", "export_id")
                   .agg(F.max_by(F.struct(*schemas.PROJECT_COLUMNS), F.col("record_pos"))
                        .alias("r")))
    w = Window.partitionBy("id").orderBy("export_id")
    flagged = per_archive.select(
        "id", "export_id", "r",
        F.lag("export_id").over(w).isNull().alias("is_new"),
        F.lag("r").over(w).alias("_prev"))
    changed = flagged.where(F.col("is_new") | ~F.col("r").eqNullSafe(F.col("_prev")))
    rows = changed.select("export_id", "is_new",
                          *[F.col(f"r.{c}").alias(c) for c in schemas.PROJECT_COLUMNS])
    return with_storage_keys(rows)


def replay_stats(members: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per archive: listed records, snapshot size after it and ids it changed.

    n_rows is a running total of first sightings, accumulated without a
    single-partition window (:func:`ordering.running_sum`).
    """
    listed = chosen_project_records(members).groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_listed"))
    per_export = deltas.groupBy("export_id").agg(
        F.count_if("is_new").alias("_new_ids"), F.count(F.lit(1)).alias("n_changed"))
    archives = members.select("export_id").distinct()
    table = (archives.join(listed, "export_id", "left").join(per_export, "export_id", "left")
             .fillna(0, ["n_listed", "_new_ids", "n_changed"]))
    running = ordering.running_sum(table, ["export_id"], "_new_ids", "n_rows")
    return running.select(
        "export_id", F.col("n_listed").cast("bigint").alias("n_listed"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_changed").cast("bigint").alias("n_changed"))


def snapshot_from_deltas(deltas: DataFrame, upto_export_id: int | None = None) -> DataFrame:
    """The snapshot as of an archive, rebuilt from written version deltas."""
    if upto_export_id is not None:
        deltas = deltas.where(F.col("export_id") <= F.lit(upto_export_id))
    return snapshot_view(last_per_id(deltas, ["export_id"], list(SNAPSHOT_COLUMNS)))


def median_export_id(members: DataFrame) -> int | None:
    """The lower median of the distinct export ids (one scalar to the Spark driver)."""
    ids = members.select("export_id").distinct()
    n = ids.count()
    if n == 0:
        return None
    numbered = ordering.row_numbers(ids, ["export_id"])
    return numbered.where(F.col("row_no") == (n - 1) // 2).first()["export_id"]
