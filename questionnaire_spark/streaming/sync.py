"""The sync job over a stream of arriving archive members.

Members of one archive may arrive in different micro-batches and archives
out of export_id order, so the snapshot cannot be folded forward batch by
batch: a project list arriving late can replace an archive's chosen list.
The state therefore keeps what each project may fall back to, in tables whose
buckets are rewritten one by one (:mod:`questionnaire_spark.sinks.buckets`):

* ``lists``    the chosen list of every archive and the ids on it, by export_id;
* ``records``  the records of all chosen lists, by project id;
* ``snapshot`` the last record of every project, by project id;
* ``base``     the store before the first batch, and ``store`` the store now, both
  by project id.

A batch looks up the archives whose lists it brings. Where one replaces the chosen
list, the projects on either list are affected. Only their buckets are read and
written again, so a batch costs what it brings, however much arrived before.

A store bucket is the base store's, upserted with the snapshot rows that differ from
it, exactly as the one-shot sync computes it, so the final store does not depend on how
the stream was split. Rows already upserted with identical values keep their
write time. Every version is tied to its batch id and never rewritten once complete:
Spark's checkpoint replays at most the last unfinished batch, with the same id
and data, and that replay is a no-op for every step already done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas
from questionnaire_spark.operators import snapshots as snap_ops
from questionnaire_spark.operators.records import chosen_project_lists, chosen_project_records
from questionnaire_spark.plans.sync import SNAPSHOT_SCHEMA, STORE_SCHEMA
from questionnaire_spark.sinks.buckets import BucketedTable
from questionnaire_spark.sinks.files import MIRROR_COLUMNS, mirror_candidates
from questionnaire_spark.sinks.versions import VersionedTable
from questionnaire_spark.streaming.answers import member_stream

LISTS_SCHEMA = "export_id bigint, member_pos int, id bigint"
RECORDS_SCHEMA = ("export_id bigint, record_pos int, id bigint, entity_id bigint, "
                  "entity_name string, template_name string, status string, created_at date, "
                  "started_at date, completed_at date")
RECORD_COLUMNS = ("export_id", "record_pos", *schemas.PROJECT_COLUMNS)
SNAPSHOT_ROW = (*schemas.SNAPSHOT_COLUMNS, "export_id")


class StreamingSync:
    """Per-batch sync logic; ``process`` is the ``foreachBatch`` function.

    A batch that affects few projects rewrites about as many of the ``buckets``; choose
    their number so that one bucket of the store is a file of useful size. It is fixed by
    the first batch.
    """

    def __init__(self, spark: SparkSession, root: str, base_store: DataFrame, buckets: int = 16):
        def table(name, key, schema):
            return BucketedTable(spark, f"{root}/{name}", key, schema, buckets)

        self.spark, self.base_store, self.buckets = spark, base_store, buckets
        self.lists = table("lists", "export_id", LISTS_SCHEMA)
        self.records = table("records", "id", RECORDS_SCHEMA)
        self.snapshots = table("snapshot", "id", SNAPSHOT_SCHEMA)
        self.base = table("base", "RowKey", STORE_SCHEMA)
        self.store = table("store", "RowKey", STORE_SCHEMA)
        self.mirror = VersionedTable(spark, f"{root}/mirror")

    def _prepare(self) -> None:
        if not self.base.is_complete(0):
            self.base.rewrite(snap_ops.typed_store(self.base_store), 0, list(range(self.buckets)))

    def _take_lists(self, batch: DataFrame, batch_id: int) -> list[int]:
        """Bring the chosen lists and their records up to date; the buckets of affected projects."""
        arrived = chosen_project_lists(batch).persist()
        archives = self.lists.touched(arrived)
        known = self.lists.read_before(batch_id, archives)
        current = known.groupBy("export_id").agg(F.max("member_pos").alias("known_pos"))
        better = (arrived.join(current, "export_id", "left")
                  .where(F.col("known_pos").isNull() | (F.col("member_pos") > F.col("known_pos")))
                  .select("export_id", "member_pos"))
        added = chosen_project_records(batch).join(
            better, ["export_id", "member_pos"], "left_semi").persist()
        replaced = known.join(better.select("export_id"), "export_id", "left_semi")
        affected = self.records.touched(added, replaced.where("id is not null"))

        if not self.records.is_complete(batch_id):
            kept = self.records.read_before(batch_id, affected).join(
                better.select("export_id"), "export_id", "left_anti")
            self.records.rewrite(kept.unionByName(added.select(*RECORD_COLUMNS)), batch_id, affected)
        # last, since the steps above compare with the lists as they were
        listed = (known.join(better.select("export_id"), "export_id", "left_anti")
                  .unionByName(better.withColumn("id", F.lit(None).cast("bigint")))
                  .unionByName(added.select("export_id", "member_pos", "id")))
        self.lists.rewrite(listed, batch_id, archives)
        added.unpersist()
        arrived.unpersist()
        return affected

    def _store_rows(self, batch_id: int, affected: list[int]) -> DataFrame:
        # these tables grow with the projects: none is broadcast, which would send it through
        # the Spark driver
        base = self.base.read(0, buckets=affected).hint("merge")
        snapshot = self.snapshots.read(batch_id, buckets=affected)
        incoming = snap_ops.as_store_rows(snap_ops.changed_rows(snapshot, base))
        cols = list(schemas.SNAPSHOT_COLUMNS)
        earlier = self.store.read_before(batch_id, affected).select(
            *[F.col(c).alias(f"_p_{c}") for c in cols],
            F.col("Timestamp").alias("_p_ts")).hint("merge")
        same = qf.null_safe_equal([incoming[c] for c in cols], [earlier[f"_p_{c}"] for c in cols])
        incoming = (incoming.join(earlier, same, "left")
                    .withColumn("Timestamp", F.coalesce("_p_ts", "Timestamp"))
                    .select(*schemas.STORE_COLUMNS))
        return base.join(incoming.select(*snap_ops.STORE_KEYS), snap_ops.STORE_KEYS,
                         "left_anti").unionByName(incoming)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._prepare()
            if not self.store.is_complete(batch_id):
                affected = self._take_lists(batch, batch_id)
                merged = snap_ops.merge_records(self.records.read(batch_id, buckets=affected))
                self.snapshots.rewrite(merged.select(*SNAPSHOT_ROW), batch_id, affected)
                self.store.rewrite(self._store_rows(batch_id, affected), batch_id, affected)
            # the log takes a batch's members once; the winner per name is found when it is read
            self.mirror.write(mirror_candidates(batch).select(*MIRROR_COLUMNS), batch_id)
        finally:
            batch.unpersist()

    def current_store(self) -> DataFrame:
        """The store after the last complete batch: buckets no batch touched are the base's."""
        self._prepare()
        version = self.store.current_version()
        written = self.store.places(version)
        untouched = [b for b in range(self.buckets) if b not in written]
        return self.store.read(version).unionByName(self.base.read(0, buckets=untouched))


def start_sync_stream(members: DataFrame, sync: StreamingSync, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    writer = (members.writeStream.foreachBatch(sync.process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_sync_stream(spark: SparkSession, source_dir: str, base_store: DataFrame, root: str,
                    max_files_per_trigger: int | None = None, buckets: int = 16) -> DataFrame:
    """Sync everything that has arrived under ``source_dir``; returns the store afterwards."""
    sync = StreamingSync(spark, root, base_store, buckets)
    members = member_stream(spark, source_dir, max_files_per_trigger)
    start_sync_stream(members, sync, f"{root}/checkpoint").awaitTermination()
    return sync.current_store()
