"""The sync job: exports into the snapshot, changed rows into the keyed store.

State lives in versioned Parquet tables under one root on shared storage::

    <root>/snapshot/v=<n>   merged project snapshot, one complete version per run or batch
    <root>/store/v=<n>      the keyed store after each upsert that changed something
    <root>/mirror/v=<n>     one row per mirrored member name, holding the winner's bytes

The store's starting content is any DataFrame (for example the landed
``store_entities`` table); it is read, never modified. Change detection
compares the whole merged snapshot with the current store, so a run after
a failure (an incomplete version is ignored) recomputes exactly the rows
still missing: a rerun repairs a partial upsert, and a rerun with nothing
new writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas
from questionnaire_spark.operators import snapshots as snap_ops
from questionnaire_spark.operators import store_history as history_ops
from questionnaire_spark.operators.exports import load_rejects
from questionnaire_spark.sinks.files import mirror_members
from questionnaire_spark.session import new_run_dir
from questionnaire_spark.sinks.versions import VersionedTable
from questionnaire_spark.sources import json_documents

STORE_SCHEMA = ("PartitionKey string, RowKey string, Timestamp timestamp, id bigint, "
                "entity_id bigint, entity_name string, template_name string, status string, "
                "created_at date, started_at date, completed_at date, review_flag string")
SNAPSHOT_COLUMNS_SCHEMA = (
    "id bigint, entity_id bigint, entity_name string, template_name string, status string, "
    "created_at date, started_at date, completed_at date, PartitionKey string, RowKey string")
DELTA_SCHEMA = ("is_new boolean, id bigint, entity_id bigint, entity_name string, "
                "template_name string, status string, created_at date, started_at date, "
                "completed_at date, PartitionKey string, RowKey string, export_id bigint")
SNAPSHOT_SCHEMA = ("id bigint, entity_id bigint, entity_name string, template_name string, "
                   "status string, created_at date, started_at date, completed_at date, "
                   "PartitionKey string, RowKey string, export_id bigint")


@dataclass
class SyncState:
    """The versioned tables of one sync deployment."""

    spark: SparkSession
    root: str

    @property
    def snapshots(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/snapshot")

    @property
    def store(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/store")

    @property
    def mirror(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/mirror")

    @property
    def rejects(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/rejects")

    def current_store(self, base_store: DataFrame) -> DataFrame:
        stored = self.store.read(schema=STORE_SCHEMA)
        return stored if stored is not None else snap_ops.typed_store(base_store)

    def current_snapshot(self) -> DataFrame | None:
        return self.snapshots.read(schema=SNAPSHOT_SCHEMA)


@dataclass
class SyncResult:
    snapshot_version: int
    store_version: int | None
    n_changed: int
    store: DataFrame


def upsert_changes(state: SyncState, snapshot: DataFrame, base_store: DataFrame,
                   version: int | None = None) -> tuple[int | None, int, DataFrame]:
    """Upsert the snapshot rows that differ from the current store.

    Returns (store version written or None, number of changed rows, store).
    Nothing is written when no row changed.
    """
    store = state.current_store(base_store)
    changes = snap_ops.changed_rows(snapshot, store).cache()
    try:
        n = changes.count()
        if n == 0:
            return None, 0, store
        updated = snap_ops.upsert(store, changes)
        if version is None:
            current = state.store.current_version()
            version = 0 if current is None else current + 1
        state.store.write(updated, version)
    finally:
        changes.unpersist()
    return version, n, state.store.read(version, schema=STORE_SCHEMA)


def snapshot_document(spark: SparkSession, path: str) -> DataFrame | None:
    """The snapshot that an earlier system left as one JSON document; None if there is none.

    The document is column-oriented (``{column: {row label: value}}``) or an array of
    records, such as a raw project list. Many tasks share its bytes. Keys and dates are
    read by the rules for project records, other columns are dropped, and of records with
    the same id the last counts. A document that is cut off or malformed, or a row without
    integer keys, raises: taken for a first run, it would lose the history.
    """
    document = json_documents.find_document(spark, path)
    if document is None:
        return None
    opening, parts = json_documents.document_parts(spark, document)
    folder = new_run_dir(spark, "document-parts")
    parts.write.parquet(folder)
    parts = spark.read.schema(parts.schema).parquet(folder)
    if opening == "[":
        rows = json_documents.array_elements(parts, schemas.PROJECT_RECORD_JSON).select(
            "at", "record.*")
    else:
        rows = json_documents.column_rows(parts, list(schemas.PROJECT_COLUMNS))

    def key(name):
        return F.coalesce(qf.strict_integer(F.col(name)), F.raise_error(F.concat(
            F.lit(f"{name} is not an integer: "), F.coalesce(name, F.lit("null")))).cast("bigint"))

    typed = rows.withColumns({"id": key("id"), "entity_id": key("entity_id")} | {
        name: qf.leading_date(F.col(name)) for name in ("created_at", "started_at", "completed_at")})
    return snap_ops.last_per_id(typed, ["at"], list(schemas.PROJECT_COLUMNS))


def sync_from_document(state: SyncState, path: str, members: DataFrame, base_store: DataFrame
                       ) -> DataFrame:
    """Start the sync from an earlier system's document and the archives that came after it.

    Runs :func:`sync_export` with the document in place of the last snapshot version; only
    a missing document counts as a first run. Returns the merged snapshot with ``source``:
    'export' where a record of ``members`` won, else 'snapshot'.
    """
    previous = snapshot_document(state.spark, path)
    result = sync_export(state, members, base_store, previous=previous)
    snapshot = state.snapshots.read(result.snapshot_version, schema=SNAPSHOT_SCHEMA)
    return snapshot.select(*schemas.SNAPSHOT_COLUMNS, F.when(
        F.col("export_id").isNull(), "snapshot").otherwise("export").alias("source"))


def sync_export(state: SyncState, members: DataFrame, base_store: DataFrame,
                mirror: bool = True, previous: DataFrame | None = None) -> SyncResult:
    """Run one sync over ``members`` (every archive given) and return the resulting store.

    1. merge all archives' chosen project lists into the snapshot, the last
       record per id winning (``previous``, by default the current snapshot
       version, loses to them);
    2. write the snapshot as a new complete version;
    3. upsert only rows that differ from the store, as a new store version,
       skipping the write when none differ;
    4. write what could not be used (unparseable members, bad keys) as a new
       version of the rejects;
    5. mirror every other member by name.
    Failed writes raise.
    """
    if previous is None:
        previous = state.current_snapshot()
    merged = snap_ops.merge_snapshots(
        members, previous=previous, keep_export_id=True)
    snap_version = state.snapshots.append_version(merged)
    snapshot = state.snapshots.read(snap_version, schema=SNAPSHOT_SCHEMA)
    store_version, n, store = upsert_changes(state, snapshot, base_store)
    state.rejects.append_version(load_rejects(members))
    if mirror:
        mirror_members(members, state.mirror)
    return SyncResult(snap_version, store_version, n, store)


def upsert_latest_archive(state: SyncState, members: DataFrame, base_store: DataFrame
                          ) -> DataFrame:
    """Upsert every record of the newest archive's chosen list (changed or not)."""
    changes = snap_ops.latest_archive_changes(members)
    store = state.current_store(base_store)
    updated = snap_ops.upsert(store, changes)
    version = state.store.append_version(updated)
    return state.store.read(version, schema=STORE_SCHEMA)


def replay_archives(spark: SparkSession, members: DataFrame, root: str) -> DataFrame:
    """Replay the sync archive by archive; write each archive's version and report them.

    Version ``export_id=<X>`` of ``<root>/versions`` holds the snapshot rows
    archive X changed; the snapshot as of X is the last row per id over the
    versions up to X (:func:`snapshots.snapshot_from_deltas`). All versions
    are written by one distributed job, partitioned by archive.
    """
    table = VersionedTable(spark, f"{root}/versions")
    table.write(snap_ops.version_deltas(members), 0, partition_by=["export_id"])
    deltas = table.read(0, schema=DELTA_SCHEMA)
    return snap_ops.replay_stats(members, deltas)


HISTORY_SCHEMA = ("PartitionKey string, RowKey string, inserted boolean, "
                  + ", ".join(f"{prefix}{name} {kind}" for prefix in ("", "old_") for name, kind in (
                      ("id", "bigint"), ("entity_id", "bigint"), ("entity_name", "string"),
                      ("template_name", "string"), ("status", "string"), ("created_at", "date"),
                      ("started_at", "date"), ("completed_at", "date")))
                  + ", old_review_flag string, version bigint")


def replay_store(spark: SparkSession, members: DataFrame, base_store: DataFrame, root: str
                 ) -> DataFrame:
    """Sync the archives one by one into the store and keep every write under ``root``.

    The history is partitioned by version, so the store as of any version
    (:func:`store_history.store_as_of`, :func:`store_history.store_before`) reads only
    the versions it needs. All of them are written by one job.
    """
    table = VersionedTable(spark, f"{root}/history")
    table.write(history_ops.store_writes(members, base_store), 0, partition_by=["version"])
    return table.read(0, schema=HISTORY_SCHEMA).select(*history_ops.HISTORY_COLUMNS)
