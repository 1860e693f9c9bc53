"""Writing jobs (sync, upsert, unpack, mirror, replay, round trip) and the remaining joins."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from questionnaire_spark import schemas
from questionnaire_spark.operators import snapshots as snap
from questionnaire_spark.plans import queries as q
from questionnaire_spark.plans import reference_sql as ref
from questionnaire_spark.plans import sync
from questionnaire_spark.sources import tables
from tests import brute
from tests.compare import _norm, duck, rows_of_spark, rows_of_sql
from tests.conftest import tables_root

VALUES = [c for c in schemas.STORE_COLUMNS if c != "Timestamp"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return os.path.join(tables_root(), request.param)


def _rows(df, cols):
    return rows_of_spark(df, cols)


def test_sync_export_matches_rule_and_rerun_writes_nothing(spark, tables_dir):
    con = duck(tables_dir)
    state = sync.SyncState(spark, tempfile.mkdtemp(prefix="sync-"))
    members = tables.export_members(spark, tables_dir)
    base = tables.store_entities(spark, tables_dir)
    first = sync.sync_export(state, members, base)
    expected_sql = ("WITH " + ref.SNAPSHOT + "," + ref.TYPED_STORE + """,
      changed AS (SELECT * FROM snapshot s WHERE NOT EXISTS (SELECT 1 FROM typed_store t WHERE
        s.id IS NOT DISTINCT FROM t.id AND s.entity_id IS NOT DISTINCT FROM t.entity_id AND
        s.entity_name IS NOT DISTINCT FROM t.entity_name AND
        s.template_name IS NOT DISTINCT FROM t.template_name AND
        s.status IS NOT DISTINCT FROM t.status AND s.created_at IS NOT DISTINCT FROM t.created_at
        AND s.started_at IS NOT DISTINCT FROM t.started_at AND
        s.completed_at IS NOT DISTINCT FROM t.completed_at AND
        s.PartitionKey IS NOT DISTINCT FROM t.PartitionKey AND s.RowKey IS NOT DISTINCT FROM t.RowKey))
      SELECT PartitionKey, RowKey, id, entity_id, entity_name, template_name, status, created_at,
             started_at, completed_at, review_flag FROM typed_store t
      WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.PartitionKey = t.PartitionKey
                        AND c.RowKey = t.RowKey)
      UNION ALL
      SELECT PartitionKey, RowKey, id, entity_id, entity_name, template_name, status, created_at,
             started_at, completed_at, NULL FROM changed""")
    assert _rows(first.store, VALUES) == rows_of_sql(con, expected_sql, VALUES)
    assert first.store.groupBy("PartitionKey", "RowKey").count().where("count > 1").isEmpty()
    store_versions = state.store.versions()
    again = sync.sync_export(state, members, base)
    assert again.n_changed == 0 and again.store_version is None
    assert state.store.versions() == store_versions
    assert _rows(again.store, schemas.STORE_COLUMNS) == _rows(first.store, schemas.STORE_COLUMNS)


def test_sync_export_repairs_an_unfinished_version(spark, tables_dir):
    root = tempfile.mkdtemp(prefix="sync-repair-")
    state = sync.SyncState(spark, root)
    members = tables.export_members(spark, tables_dir)
    base = tables.store_entities(spark, tables_dir)
    # a store version left without its commit marker, as a crash mid-write leaves it
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        snap.typed_store(base).limit(3).write.parquet(f"{root}/store/v=0")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert state.store.versions() == []
    result = sync.sync_export(state, members, base)
    fresh = sync.sync_export(sync.SyncState(spark, tempfile.mkdtemp()), members, base)
    assert _rows(result.store, VALUES) == _rows(fresh.store, VALUES)


def test_upsert_store(spark, tables_dir):
    out = q.upsert_store(spark, tables_dir)
    members = tables.export_members(spark, tables_dir)
    changes = snap.latest_archive_changes(members)
    store = snap.typed_store(tables.store_entities(spark, tables_dir))
    keys = ["PartitionKey", "RowKey"]
    kept = store.join(changes.select(*keys), keys, "left_anti")
    want = Counter(_rows(kept, VALUES)) + Counter(
        _rows(changes.withColumn("review_flag", F.lit(None).cast("string")), VALUES))
    assert Counter(_rows(out, VALUES)) == want
    assert out.count() == out.select(*keys).distinct().count()


def test_snapshot_roundtrip(spark, tables_dir):
    cols = list(schemas.SNAPSHOT_COLUMNS)
    got = q.snapshot_roundtrip(spark, tables_dir)
    assert got.schema.simpleString() == q.merge_snapshots(spark, tables_dir).schema.simpleString()
    assert _rows(got, cols) == _rows(q.merge_snapshots(spark, tables_dir), cols)


def test_column_json_is_one_valid_document(spark, tables_dir):
    import json
    from questionnaire_spark.sinks import column_json
    root = tempfile.mkdtemp(prefix="coljson-")
    snapshot = q.merge_snapshots(spark, tables_dir)
    column_json.write_column_json(snapshot, f"{root}/doc", label="RowKey")
    parts = sorted(p for p in os.listdir(f"{root}/doc") if p.startswith("part-"))
    text = "".join(open(f"{root}/doc/{p}", encoding="utf-8").read() for p in parts)
    doc = json.loads(text)
    assert list(doc) == list(schemas.SNAPSHOT_COLUMNS)
    assert len(doc["id"]) == snapshot.count()
    back = sync.snapshot_document(spark, f"{root}/doc")
    assert _rows(back, ["id", "status"]) == _rows(snapshot, ["id", "status"])
    column_json.write_records_json(snapshot, f"{root}/rec")
    rec = column_json.read_records_json(spark, f"{root}/rec", sync.SNAPSHOT_COLUMNS_SCHEMA)
    assert _rows(rec, list(schemas.SNAPSHOT_COLUMNS)) == _rows(snapshot,
                                                               list(schemas.SNAPSHOT_COLUMNS))


def test_replay_versions_and_snapshot_as_of(spark, tables_dir):
    con = duck(tables_dir)
    got = {r["export_id"]: r for r in q.sync_replay_versions(spark, tables_dir).collect()}
    ids = sorted(r[0] for r in con.execute(
        "SELECT DISTINCT export_id FROM export_members").fetchall())
    chosen = con.execute("WITH " + ref.CHOSEN + """
        SELECT export_id, record_pos, id, entity_id, entity_name, template_name, status,
               created_at, started_at, completed_at FROM chosen_records
        ORDER BY export_id, record_pos""").fetchall()
    state: dict = {}
    for x in ids:
        before = dict(state)
        listed = [r for r in chosen if r[0] == x]
        for r in listed:
            state[r[2]] = r[2:]
        changed = sum(1 for k, v in state.items() if before.get(k) != v)
        row = got[x]
        assert (row["n_listed"], row["n_rows"], row["n_changed"]) == (
            len(listed), len(state), changed)
    median = ids[(len(ids) - 1) // 2]
    as_of = {}
    for r in chosen:
        if r[0] <= median:
            as_of[r[2]] = r[2:]
    got_as_of = {r["id"]: r for r in q.snapshot_as_of(spark, tables_dir).collect()}
    assert set(got_as_of) == set(as_of)
    for k, v in as_of.items():
        assert got_as_of[k]["status"] == v[4] and got_as_of[k]["entity_id"] == v[1]


def test_unpack_archives(spark, tables_dir):
    report = q.unpack_archives(spark, tables_dir)
    rows = brute.members(tables_dir)
    got = {(r["export_id"], r["member_pos"]): r for r in report.collect()}
    assert len(got) == len(rows)
    root = None
    winners: dict = {}
    for m in rows:
        r = got[(m["export_id"], m["member_pos"])]
        name = m["member"]
        unsafe = name.startswith(("/", "\\")) or ".." in name.replace("\\", "/").split("/")
        assert r["accepted"] == (not unsafe) and r["n_bytes"] == len(m["content"])
        if not unsafe:
            folder = m["archive"][:-4] if m["archive"].endswith(".zip") else m["archive"]
            assert r["path"] == f"{folder}/{name}"
            best = winners.get(r["path"])
            if best is None or m["member_pos"] > best["member_pos"]:
                winners[r["path"]] = m
        else:
            assert r["path"] is None
    root = _unpack_root(spark)
    for rel, m in winners.items():
        with open(os.path.join(root, rel), "rb") as fh:
            assert fh.read() == m["content"]


def _unpack_root(spark):
    from questionnaire_spark.session import checkpoint_root
    base = checkpoint_root(spark)
    runs = sorted((e for e in os.scandir(base) if e.name.startswith("unpack-")),
                  key=lambda e: e.stat().st_mtime)
    return runs[-1].path


def test_mirror_members(spark, tables_dir):
    got = {r["member"]: r for r in q.mirror_members(spark, tables_dir).collect()}
    want: dict = {}
    for m in sorted(brute.members(tables_dir), key=lambda m: (m["export_id"], m["member_pos"])):
        if m["member"] != "projects.json":
            want[m["member"]] = m
    assert set(got) == set(want)
    for name, m in want.items():
        assert (got[name]["export_id"], got[name]["member_pos"], got[name]["n_bytes"]) == (
            m["export_id"], m["member_pos"], len(m["content"]))


def test_id_batches_laws(spark, tables_dir):
    batches = q.id_batches(spark, tables_dir).collect()
    ids = [i for b in batches for i in b["ids"]]
    current = {str(r["id"]) for r in q.current_projects(spark, tables_dir).collect()}
    assert sorted(ids) == sorted(current)
    assert sorted(b["batch_no"] for b in batches) == list(range(len(batches)))
    assert all(0 < b["n_ids"] == len(b["ids"]) <= q.ID_BATCH_SIZE for b in batches)
    assert len(batches) == -(-len(current) // q.ID_BATCH_SIZE)


def test_load_export(spark, tables_dir):
    con = duck(tables_dir)
    sql = "WITH " + ref.CHOSEN + ref.RESPONSE_CTES + """
        SELECT p.export_id, p.record_pos AS project_pos, r.member_pos, r.record_pos, p.id,
               r.project_id, p.entity_name AS entity_name_x, r.entity_name AS entity_name_y,
               p.status, r.updated_at, json_array_length(r.response) AS n
        FROM chosen_records p JOIN response_records r
          ON p.export_id = r.export_id AND p.id = r.project_id"""
    df = q.load_export(spark, tables_dir).withColumn("n", F.size("response"))
    cols = ["export_id", "project_pos", "member_pos", "record_pos", "id", "project_id",
            "entity_name_x", "entity_name_y", "status", "updated_at", "n"]
    assert rows_of_spark(df, cols) == rows_of_sql(con, sql, cols)


def test_attachment_links(spark, tables_dir):
    rows = brute.members(tables_dir)
    names = {(m["export_id"], m["member"]) for m in rows}
    want = []
    for a in brute.answers(rows):
        if a["response_type"] != "type_attachment":
            continue
        files = brute.typed(a)["value_list"] or []
        folder = a["member"][:-len("/responses/responses.json")] \
            if a["member"].endswith("/responses/responses.json") else a["member"]
        for i, f in enumerate(files):
            want.append((a["export_id"], a["member_pos"], a["record_pos"], a["answer_pos"],
                         a["project_id"], i, f,
                         (a["export_id"], f"{folder}/documents/{f}") in names))
    cols = ["export_id", "member_pos", "record_pos", "answer_pos", "project_id", "file_pos",
            "file_name", "found"]
    assert rows_of_spark(q.attachment_links(spark, tables_dir), cols) == Counter(
        tuple(_norm(v) for v in w) for w in want)


def test_export_inventory(spark, tables_dir):
    got = {r["export_id"]: r for r in q.export_inventory(spark, tables_dir).collect()}
    exports = {r["export_id"] for r in tables.exports(spark, tables_dir).collect()}
    assert set(got) == exports
    orphans = Counter(r["export_id"] for r in q.orphan_responses(spark, tables_dir).collect())
    missing = Counter(r["export_id"] for r in
                      q.projects_without_responses(spark, tables_dir).collect())
    malformed = Counter(r["export_id"] for r in q.malformed_members(spark, tables_dir).collect())
    rows = brute.members(tables_dir)
    for x in exports:
        mine = [m for m in rows if m["export_id"] == x]
        r = got[x]
        assert r["n_members"] == len(mine)
        assert r["n_bytes"] == sum(len(m["content"]) for m in mine)
        assert r["n_project_lists"] == sum(m["member"].endswith("projects.json") for m in mine)
        assert (r["n_orphans"], r["n_missing"], r["n_malformed"]) == (
            orphans[x], missing[x], malformed[x])


def test_mirror_log_appends_only_new_members(spark, tables_dir):
    from questionnaire_spark.sinks import files
    from questionnaire_spark.sinks.versions import VersionedTable
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="mirror-"))
    members = tables.export_members(spark, tables_dir)
    first_half = members.where(F.col("export_id") <= F.lit(
        members.agg(F.min("export_id")).first()[0]))
    files.mirror_members(first_half, table)
    files.mirror_members(members, table)
    versions = table.versions()
    again = files.mirror_members(members, table)
    assert table.versions() == versions
    log = files.mirror_log(table)
    assert log.count() == log.select("export_id", "member_pos").distinct().count()
    content = {r["member"]: bytes(r["content"]) for r in files.mirrored_content(table).collect()}
    want: dict = {}
    for m in sorted(brute.members(tables_dir), key=lambda m: (m["export_id"], m["member_pos"])):
        if m["member"] != "projects.json":
            want[m["member"]] = m["content"]
    assert content == want and again.count() == len(want)


def test_every_job_runs_on_empty_tables(spark, tmp_path):
    import inspect
    from questionnaire_spark.plans import queries
    for name, schema in schemas.INPUT_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs = [f for n, f in inspect.getmembers(queries, inspect.isfunction)
            if not n.startswith("_") and f.__module__ == queries.__name__]
    assert len(jobs) > 60
    for job in jobs:
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
