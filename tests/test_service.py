"""The service source and export fetches, against a file-backed stand-in."""

from __future__ import annotations

import base64
import json
import os
import tempfile

import pytest

from questionnaire_spark.plans import service as jobs
from questionnaire_spark.sources import service

TRANSPORT = "tests.fake_service:FileService"

# made-up projects and archives, with a quoted id, a lower-case status and a
# template differing only by a trailing space
DATA = {
    "firms": [{"id": 1, "name": "Alpha & Co"}, {"id": 2, "name": "Bêta"}],
    "products": [{"id": 10, "firm_id": 1}],
    "projects": [
        {"id": " 101 ", "entity_id": 11, "template_name": "Infra", "status": "Completed",
         "created_at": "2025-01-05", "custom_fields": [1, 2]},
        {"id": 102, "entity_id": 12, "template_name": "Infra ", "status": "completed",
         "created_at": "2025-02-20T10:00:00Z"},
        {"id": 103, "entity_id": 13, "template_name": "Infra", "status": "Started",
         "created_at": "2025-03-01"},
        {"id": 104, "entity_id": 14, "template_name": "Infra", "status": "Approved",
         "created_at": "2025-06-30"},
    ],
    "archives": {
        "2025-01-01": [["projects.json", base64.b64encode(b"[]").decode()],
                       ["101_Blue/notes/n.txt", base64.b64encode(b"note").decode()],
                       ["101_Blue/responses/responses.json",
                        base64.b64encode(b"[{\"project_id\": 101}]").decode()]],
        "ids:101,102": [["projects.json", base64.b64encode(b"[{\"id\": 101}]").decode()]],
    },
}


@pytest.fixture(scope="module")
def options():
    path = os.path.join(tempfile.mkdtemp(prefix="service-"), "service.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(DATA, fh)
    return {"path": path}


def test_date_slices_cover_window():
    slices = service.date_slices("2025-01-01", "2025-03-31", 30)
    assert slices[0] == ("2025-01-01", "2025-01-30") and slices[-1][1] == "2025-03-31"
    assert len(slices) == 3


def test_request_dates_must_be_real():
    with pytest.raises(ValueError):
        service.check_date("2025-13-45x", "start_date")
    with pytest.raises(ValueError):
        service.check_date("2021-02-30", "end_date")
    assert service.check_date("2025-01-31", "x") == "2025-01-31"


def test_projects_scan_filters_remotely_and_by_template(spark, options):
    root = tempfile.mkdtemp(prefix="pulls-")
    df = jobs.projects_scan(spark, root, TRANSPORT, options, template="Infra",
                            status=" Completed , approved", start_date="2025-01-01",
                            end_date="2025-06-30", slice_days=31)
    rows = sorted(df.collect(), key=lambda r: r["created_at"])
    assert [r["id"] for r in rows] == [" 101 ", "104"]
    assert rows[0]["custom_fields"] == "[1, 2]" or json.loads(rows[0]["custom_fields"]) == [1, 2]
    # slices are separate partitions, so every row appears once
    assert df.count() == 2 and {r["pull_id"] for r in rows} == {0}
    again = jobs.projects_scan(spark, root, TRANSPORT, options, template="Infra")
    assert {r["pull_id"] for r in again.collect()} == {1}


def test_firm_listing(spark, options):
    df = service.read_listing(spark, "firms", TRANSPORT, options)
    names = sorted(json.loads(r["listing"])["name"] for r in df.collect())
    assert names == ["Alpha & Co", "Bêta"]


def test_exports_expand_in_archive_order(spark, options):
    requests = spark.createDataFrame(
        [(7, "2025-01-01", "2025-01-31", None, None, True, True, None, None)],
        "export_id bigint, start_date string, end_date string, status string, date_type string, "
        "exclude_documents boolean, exclude_notes boolean, project_ids array<bigint>, "
        "options string")
    members = service.fetch_exports(requests, TRANSPORT, options).collect()
    assert [(m["member"], m["member_pos"]) for m in members] == [
        ("projects.json", 0), ("101_Blue/responses/responses.json", 1)]
    assert members[1]["content"] == b"[{\"project_id\": 101}]"
    ids = spark.createDataFrame([(0, 2, ["101", "102"])], "batch_no bigint, n_ids int, "
                                "ids array<string>")
    by_ids = service.fetch_exports(service.id_batch_requests(ids, 100), TRANSPORT, options)
    assert [(m["export_id"], m["member"]) for m in by_ids.collect()] == [(100, "projects.json")]


def test_archives_are_downloaded_in_pieces(spark, options):
    requests = spark.createDataFrame([(7, "2025-01-01", "2025-01-31")],
                                     "export_id bigint, start_date string, end_date string")
    fetched, downloaded = (
        service.fetch_exports(requests, f"tests.fake_service:{name}", options)
        .drop("modified_at").collect() for name in ("FileService", "DownloadService"))
    assert downloaded == fetched and len(downloaded) == 2


def test_listings_are_read_record_by_record():
    payload = ' [ {"id": 1, "name": "a, ] \\" b"} ,\n{"id": 2}, null ] '.encode()
    assert list(service.listed_records(payload)) == json.loads(payload)
    assert list(service.listed_records(b"[]")) == []
    found = service.listed_records(b'[{"id": 1}, {"id": ')
    assert next(found) == {"id": 1}
    for broken in (b'[{"id": 1}, {"id": ', b"[1, 2", b"[1, ]", b"[1] 2", b"{}", b"]", b""):
        with pytest.raises(ValueError):
            list(service.listed_records(broken))


def test_members_are_handed_on_before_all_are_read(monkeypatch):
    monkeypatch.setattr(service, "BATCH_BYTES", 10)
    read = []

    def members():
        for k, size in enumerate((4, 6, 0, 30, 1)):
            read.append(k)
            yield 7, "export-7.zip", f"m{k}", k, None, b"x" * size

    batches = service.member_batches(members())
    assert next(batches).column("member").to_pylist() == ["m0", "m1"] and read == [0, 1]
    assert [b.column("member_pos").to_pylist() for b in batches] == [[2, 3], [4]]
