"""The streaming sync batch by batch; archives and stores are made up for the tests."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from questionnaire_spark import schemas
from questionnaire_spark.plans.sync import SyncState, sync_export
from questionnaire_spark.streaming.sync import StreamingSync

BUCKETS = 8


def listed(spark, *lists):
    """(export_id, member_pos, {project id: status}) as members; a None list is no JSON."""
    rows = [(e, f"{e}.zip", f"{pos}/projects.json", pos, None,
             b"[" if found is None else json.dumps(
                 [{"id": i, "entity_id": i % 3, "status": s} for i, s in found.items()]).encode())
            for e, pos, found in lists]
    return spark.createDataFrame(rows, schemas.EXPORT_MEMBERS)


def base_store(spark, ids):
    return spark.createDataFrame(
        [(str(i % 3), str(i), None, i, i % 3, None, None, "Old", None, None, None, "keep")
         for i in ids], schemas.STORE_ENTITIES)


def statuses(store):
    return {(r.PartitionKey, r.RowKey, r.status, r.review_flag) for r in store.collect()}


def rewritten(table, version):
    return sum(v == version for v in table.places(version).values())


def test_a_batch_reads_and_writes_only_its_buckets(spark, tmp_path):
    base = base_store(spark, range(200))
    sync = StreamingSync(spark, str(tmp_path), base, BUCKETS)
    sync.process(listed(spark, (1, 0, {i: "Started" for i in range(300)})), 0)
    sync.process(listed(spark, (2, 0, {7: "Completed"})), 1)
    assert rewritten(sync.store, 0) == BUCKETS and rewritten(sync.store, 1) == 1

    # all other buckets may be unreadable, and the next batch for the project still goes through
    own = sync.store.places(1)
    bucket = next(b for b, v in own.items() if v == 1)
    for name in ("records", "snapshot", "store", "base"):
        for file in (Path(tmp_path) / name).glob("v=*/bucket=*/*.parquet"):
            if file.parent.name != f"bucket={bucket}":
                file.write_bytes(b"unreadable")
    sync.process(listed(spark, (3, 0, {7: "Approved"})), 2)
    assert [r.status for r in sync.store.read(2, buckets=[bucket]).where("id = 7").collect()] == [
        "Approved"]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [2, 0, 4, 1, 3]])
def test_the_store_does_not_depend_on_arrival(spark, tmp_path, order):
    lists = [(1, 0, {1: "Started", 2: "Started", 9: "Started"}), (2, 0, {1: "Completed", 3: "Invited"}),
             (2, 5, {2: "Approved"}), (3, 1, None), (1, 4, {1: "Invited", 4: "Old"})]
    base = base_store(spark, [2, 4, 6])
    sync = StreamingSync(spark, str(tmp_path / "stream"), base, BUCKETS)
    for batch_id, k in enumerate(order):
        sync.process(listed(spark, lists[k]), batch_id)
    whole = sync_export(SyncState(spark, str(tmp_path / "batch")), listed(spark, *lists), base)
    assert statuses(sync.current_store()) == statuses(whole.store)


def test_a_batch_that_failed_between_two_tables_is_finished_by_its_replay(spark, tmp_path, monkeypatch):
    base = base_store(spark, [1, 2])
    sync = StreamingSync(spark, str(tmp_path), base, BUCKETS)
    sync.process(listed(spark, (1, 0, {1: "Started", 5: "Started"})), 0)
    batch = listed(spark, (1, 3, {1: "Completed"}))
    with monkeypatch.context() as broken:
        def fail(*_):
            raise OSError("no space")
        broken.setattr(sync, "_store_rows", fail)
        with pytest.raises(OSError):
            sync.process(batch, 1)
    assert sync.store.versions() == [0]
    again = StreamingSync(spark, str(tmp_path), base, BUCKETS)
    again.process(batch, 1)
    after = again.current_store().collect()
    assert {(r.RowKey, r.status) for r in after} == {("1", "Completed"), ("2", "Old")}
    again.process(batch, 1)
    assert sorted(map(tuple, again.current_store().collect()), key=str) == sorted(map(tuple, after), key=str)


def test_the_number_of_buckets_stays_fixed(spark, tmp_path):
    StreamingSync(spark, str(tmp_path), base_store(spark, [1]), 4).process(
        listed(spark, (1, 0, {1: "Started"})), 0)
    with pytest.raises(ValueError, match="4 buckets"):
        StreamingSync(spark, str(tmp_path), base_store(spark, [1]), 8).current_store()


def test_tables_that_grow_are_not_broadcast(spark, tmp_path, capsys):
    sync = StreamingSync(spark, str(tmp_path), base_store(spark, [1, 2]), BUCKETS)
    sync.process(listed(spark, (1, 0, {1: "Started", 5: "Started"})), 0)
    sync.process(listed(spark, (2, 0, {5: "Completed"})), 1)
    capsys.readouterr()
    sync._store_rows(1, list(range(BUCKETS))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
