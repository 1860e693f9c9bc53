"""One JSON document shared by many tasks; all documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql.types import StructType

from questionnaire_spark.plans import sync
from questionnaire_spark.sources import json_documents as documents
from questionnaire_spark.sources import tables

NAMES = ['say "x"', "\\", 'ends \\"', "},{", '":{', "é漢😀", None, "", "[" * 40, "a\\\\\\\"b", "\n\t"]


def elements(spark, path, size):
    opening, parts = documents.document_parts(spark, documents.find_document(spark, str(path)), size)
    return opening, parts


@pytest.mark.parametrize("indent, size", [(None, 9), (None, 100), (1, 64), (None, 1 << 20)])
def test_parts_are_found_wherever_the_ranges_lie(spark, tmp_path, indent, size):
    records = [{"id": k, "name": name, "more": [1, {"x": "]"}]} for k, name in enumerate(NAMES)]
    (tmp_path / "list").write_text(json.dumps(records, indent=indent, ensure_ascii=False))
    opening, parts = elements(spark, tmp_path / "list", size)
    assert opening == "["
    assert [json.loads(r.text) for r in parts.orderBy("at").collect()] == records
    columns = {c: {f"row {k * 3}": r[c] for k, r in enumerate(records)} for c in ("name", "id", "more")}
    (tmp_path / "columns").write_text(json.dumps(columns, indent=indent))
    opening, parts = elements(spark, tmp_path / "columns", size)
    assert opening == "{"
    rows = documents.column_rows(parts, ["id", "name", "absent"]).orderBy("at").collect()
    assert sorted((int(r.id), r.name, r.absent) for r in rows) == [
        (k, name, None) for k, name in enumerate(NAMES)]


@pytest.mark.parametrize("text", [
    "", "5", '[{"a":1}', '[{"a":"x]', '[{"a":1}] []', '[{"a":1}],"x":[]', '[{"a":1},]', "[1]",
    '[{"a":1}}', '[{"a":1},,{"a":2}]', '{"a":1}', '{"a":{"0":1},}', '{"a":[1]}', '[{"a":NaN}]'])
def test_unreadable_documents_raise(spark, tmp_path, text):
    (tmp_path / "bad").write_text(text)
    with pytest.raises(Exception):
        opening, parts = elements(spark, tmp_path / "bad", 5)
        (documents.array_elements(parts, StructType().add("a", "string")) if opening == "["
         else documents.column_rows(parts, ["a"])).collect()


def project(i, status, **other):
    return {"id": i, "entity_id": 5, "entity_name": "Fund", "template_name": "T", "status": status,
            "created_at": "2024-01-02T03:04:05Z", "started_at": None, "completed_at": None,
            "custom_fields": [{"x": 1}]} | other


def landed(spark, *records):
    rows = [(9, "9.zip", "projects.json", 0, None, json.dumps(records).encode())] if records else []
    return spark.createDataFrame(rows, "export_id long, archive string, member string, "
                                 "member_pos int, modified_at timestamp, content binary")


def test_sync_starts_from_either_layout(spark, small_tables, tmp_path):
    store = tables.store_entities(spark, small_tables).limit(0)
    records = [project(" 1 ", "Started"), project(2, "Invited"), project(1, "Completed"),
               project(3, "Invited")]
    (tmp_path / "records").write_text(json.dumps(records))
    kept = {c: {str(k): r[c] for k, r in enumerate(records) if k} for c in records[0]}
    (tmp_path / "columns").write_text(json.dumps(kept))
    want = {(1, "Completed", "snapshot"), (2, "Approved", "export"), (3, "Invited", "snapshot"),
            (4, "Invited", "export")}
    for name in ("records", "columns"):
        state = sync.SyncState(spark, str(tmp_path / f"state-{name}"))
        found = sync.sync_from_document(
            state, str(tmp_path / name),
            landed(spark, project(2, "Approved"), project(4, "Invited")), store).collect()
        assert {(r.id, r.status, r.source) for r in found} == want
        assert {r.created_at for r in found} == {dt.date(2024, 1, 2)}
        assert {(r.id, r.status) for r in state.store.read().collect()} == {w[:2] for w in want}


@pytest.mark.parametrize("keep", [-1, 40, 0])
def test_a_document_cut_off_changes_nothing(spark, small_tables, tmp_path, keep):
    store = tables.store_entities(spark, small_tables)
    text = json.dumps({c: {"0": v} for c, v in project(1, "Started").items()})
    (tmp_path / "document").write_text(text[:keep])
    state = sync.SyncState(spark, str(tmp_path / "state"))
    with pytest.raises(Exception):
        sync.sync_from_document(state, str(tmp_path / "document"), landed(spark), store)
    assert not state.snapshots.versions() and not state.store.versions()


def test_a_missing_document_is_a_first_run(spark, small_tables, tmp_path):
    state = sync.SyncState(spark, str(tmp_path / "state"))
    found = sync.sync_from_document(state, str(tmp_path / "none"), landed(
        spark, project(2, "Approved")), tables.store_entities(spark, small_tables))
    assert [(r.id, r.source) for r in found.collect()] == [(2, "export")]
