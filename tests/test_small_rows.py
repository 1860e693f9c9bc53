"""Rules on small rows built here, odd ones included (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas
from questionnaire_spark.operators import answers, ordering, projects, records, snapshots
from questionnaire_spark.operators import exports as exp

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def members_of(spark, rows):
    """(export_id, member, member_pos, content) tuples as an export_members DataFrame."""
    data = [(e, f"export-{e}.zip", m, p, TS,
             c if isinstance(c, bytes) else json.dumps(c).encode()) for e, m, p, c in rows]
    return spark.createDataFrame(data, schemas.EXPORT_MEMBERS)


def test_integer_rule(spark):
    values = ["7", " 7 ", "+7", "-7", "7.0", "1e3", "x7", "", None, " 12 ",
              "99999999999999999999", "0012"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(qf.strict_integer(F.col("v"))).collect()]
    assert got == [7, 7, 7, -7, None, None, None, None, None, 12, None, 12]


def test_dates(spark):
    values = ["2025-01-31", "2025-01-31T10:00:00Z", "2021-02-30", "01/05/2023", "2025-13-45x",
              None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(qf.leading_date(F.col("v")).alias("lead"),
                     qf.date_exact(F.col("v")).alias("exact"),
                     qf.date_loose_prefix(F.col("v")).alias("loose")).collect()
    assert [r["lead"] for r in rows] == [dt.date(2025, 1, 31), dt.date(2025, 1, 31), None, None,
                                         None, None]
    assert [r["exact"] for r in rows] == [dt.date(2025, 1, 31), None, None, None, None, None]
    assert [r["loose"] for r in rows] == [True, True, True, False, True, False]


def test_unsafe_names_and_paths(spark):
    names = ["a/b.txt", "/etc/x", "\\x", "a/../b", "..", "a/...", "a..b/c", "a\\..\\b"]
    df = spark.createDataFrame([(n,) for n in names], "m string")
    assert [r[0] for r in df.select(qf.unsafe_member_name(F.col("m"))).collect()] == [
        False, True, True, True, True, False, False, True]
    p = spark.createDataFrame([(5, "Blue  Fund\tIV / A"), (6, None)], "id bigint, n string")
    got = [r[0] for r in p.select(qf.response_path(F.col("id"), F.col("n"))).collect()]
    assert got == ["5_BlueFund\tIV/A/responses/responses.json", None]


def test_framing_and_bad_keys(spark):
    m = members_of(spark, [
        (1, "projects.json", 0, [{"id": " 11 ", "entity_id": 1}, {"id": 12.5, "entity_id": 1},
                                 {"id": "13"}]),
        (1, "meta/projects.json", 1, b'[{"id": 1}] trailing'),
        (1, "11_X/responses/responses.json", 2, b'{"project_id": 11}'),
        (1, "12_X/responses/responses.json", 3, b'[{"project_id": 12}, 5]'),
        (1, "13_X/responses/responses.json", 4, b'\xff\xfe'),
        (1, "14_X/responses/responses.json", 5, b'[]'),
    ])
    bad = {(r["member_pos"]) for r in records.malformed_members(m).collect()}
    assert bad == {1, 2, 3, 4}
    keys = {(r["record_pos"], r["field"], r["raw"]) for r in records.bad_keys(m).collect()}
    assert keys == {(1, "id", "12.5"), (2, "entity_id", None)}
    good = records.project_records(m).collect()
    assert [(r["record_pos"], r["id"]) for r in good] == [(0, 11)]


def test_answers_take_section_fields_from_either_level(spark):
    m = members_of(spark, [(1, "5_A/responses/responses.json", 0, [
        {"project_id": "5", "section_id": 1, "response": [
            {"question_id": 9, "value": " Mixed Case ", "subsection_id": 3},
            {"question_id": 10, "value": {"k": [1, 2]}}, {"question_id": 11, "value": None}]},
        {"project_id": 5, "response": []},
        {"project_id": 5, "response": [{"question_id": 9, "section_id": 2, "value": 42.0}]},
    ])])
    rows = answers.flatten_answers(m).orderBy("record_pos", "answer_pos").collect()
    assert [(r["record_pos"], r["answer_pos"], r["section_id"], r["subsection_id"])
            for r in rows] == [(0, 0, 1, 3), (0, 1, 1, None), (0, 2, 1, None), (2, 0, 2, None)]
    assert rows[0]["value"] == " Mixed Case "
    assert json.loads(rows[1]["value"]) == {"k": [1, 2]}
    assert rows[2]["value"] is None and float(rows[3]["value"]) == 42.0


def _grid_members(spark, table_text):
    doc = ('[{"project_id": 1, "response": [{"question_id": 7, "response_type": "type_grid", '
           '"table_data": ' + table_text + '}]}]')
    return members_of(spark, [(1, "1_A/responses/responses.json", 0, doc.encode())])


def test_answers_beside_other_values_are_kept(spark):
    m = members_of(spark, [(1, "5_A/responses/responses.json", 0, [
        {"project_id": 5, "response": [5, {"question_id": 9, "value": 42.0}, [1], None, "x"]},
        {"project_id": 5, "response": [{"question_id": 10, "value": "v"}]},
        {"project_id": 5}, {"project_id": 5, "response": {"question_id": 11}}])])
    rows = answers.flatten_answers(m).orderBy("record_pos", "answer_pos").collect()
    assert [(r["record_pos"], r["answer_pos"], r["question_id"], r["value"]) for r in rows] == [
        (0, 0, None, None), (0, 1, 9, "42.0"), (0, 2, None, None), (0, 3, None, None),
        (0, 4, None, None), (1, 0, 10, "v")]
    assert [r["n_answers"] for r in records.response_records(m).orderBy("record_pos").collect()
            ] == [5, 1, 0, 0]


def test_typed_values(spark):
    rows = [("type_integer", "42.0"), ("type_integer", " -3 "), ("type_numeric", "1,250.00"),
            ("type_numeric", " 12.50 "), ("type_percentage", "12.5%"), ("type_percentage", "n/a"),
            ("type_date", "2021-02-30"), ("type_date", "2025-03-01"), ("type_boolean", " YES "),
            ("type_noplus", "No"), ("type_checkbox", '["a", "a", " b"]'),
            ("type_checkbox", '["a", 1]'), ("type_bookends", "[1, 2.5]"),
            ("type_bookends", "[1]"), ("type_text", "  keep  ")]
    df = spark.createDataFrame(rows, "response_type string, value string")
    t = answers.typed_columns(df).collect()
    assert t[0]["value_integer"] is None and t[1]["value_integer"] == -3
    assert t[2]["value_number"] is None and float(t[3]["value_number"]) == 12.5
    assert float(t[4]["value_number"]) == 12.5 and t[5]["value_number"] is None
    assert t[6]["value_date"] is None and t[7]["value_date"] == dt.date(2025, 3, 1)
    assert t[8]["value_bool"] is True and t[9]["value_bool"] is False
    assert t[10]["value_list"] == ["a", "a", " b"] and t[11]["value_list"] is None
    assert (float(t[12]["value_min"]), float(t[12]["value_max"])) == (1.0, 2.5)
    assert t[13]["value_min"] is None and t[14]["value_text"] == "  keep  "
    flagged = [r[0] for r in answers.typed_columns(df).select(answers.is_rejected()).collect()]
    assert flagged == [True, False, True, False, False, True, True, False, False, False, False,
                       True, False, True, False]


def test_last_record_wins_and_chosen_list(spark):
    m = members_of(spark, [
        (2, "projects.json", 0, [{"id": 1, "entity_id": 10, "status": "Started"},
                                 {"id": 1, "entity_id": 11, "status": "completed"}]),
        (1, "projects.json", 0, [{"id": 1, "entity_id": 10, "status": "Approved"},
                                 {"id": 2, "entity_id": 20, "template_name": "T"}]),
        # a later project list of archive 1 replaces its first one
        (1, "meta/projects.json", 3, [{"id": 2, "entity_id": 20}]),
    ])
    snap = {r["id"]: r for r in snapshots.merge_snapshots(m).collect()}
    assert snap[1]["status"] == "completed" and snap[1]["PartitionKey"] == "11"
    assert snap[2]["template_name"] is None and snap[2]["RowKey"] == "2"
    hist = snapshots.project_status_history(m).orderBy("export_id", "record_pos").collect()
    assert [(r["export_id"], r["status"], r["previous_status"]) for r in hist] == [
        (1, None, None), (2, "Started", None), (2, "completed", "Started")]


def test_upsert_never_deletes_stale_keys(spark):
    store = spark.createDataFrame(
        [("10", "1", TS, 1, 10, "n", "t", "Started", None, None, None, "flag"),
         ("99", "5", TS, 5, 99, "m", "t", None, None, None, None, None)],
        "PartitionKey string, RowKey string, Timestamp timestamp, id bigint, entity_id bigint, "
        "entity_name string, template_name string, status string, created_at date, "
        "started_at date, completed_at date, review_flag string")
    changes = spark.createDataFrame(
        [(1, 11, "n", "t", "Completed", None, None, None, "11", "1")],
        "id bigint, entity_id bigint, entity_name string, template_name string, status string, "
        "created_at date, started_at date, completed_at date, PartitionKey string, RowKey string")
    out = {(r["PartitionKey"], r["RowKey"]): r for r in snapshots.upsert(store, changes).collect()}
    assert set(out) == {("10", "1"), ("99", "5"), ("11", "1")}
    assert out[("11", "1")]["review_flag"] is None and out[("10", "1")]["review_flag"] == "flag"
    stale = snapshots.stale_store_keys(changes, store).collect()
    assert [(r["PartitionKey"], r["snapshot_partition_key"]) for r in stale] == [("10", "11")]
    assert snapshots.changed_rows(changes, store).count() == 1


def test_null_safe_change_detection(spark):
    row = (1, 10, None, "t", None, None, None, None, "10", "1")
    schema = ("id bigint, entity_id bigint, entity_name string, template_name string, "
              "status string, created_at date, started_at date, completed_at date, "
              "PartitionKey string, RowKey string")
    snap = spark.createDataFrame([row], schema)
    store = spark.createDataFrame([row + (TS, None)], schema + ", Timestamp timestamp, "
                                  "review_flag string")
    assert snapshots.changed_rows(snap, store).isEmpty()


def test_row_numbers_are_gap_free_over_many_partitions(spark):
    df = spark.range(0, 1000, numPartitions=13).select((F.col("id") % 97).alias("k"),
                                                         F.col("id"))
    numbered = ordering.row_numbers(df, ["k", "id"])
    rows = numbered.orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == list(range(1000))
    assert [(r["k"], r["id"]) for r in rows] == sorted((r["k"], r["id"]) for r in rows)
    sums = ordering.running_sum(spark.range(1, 101, numPartitions=7).withColumnRenamed("id", "v"),
                                ["v"], "v", "total").orderBy("v").collect()
    assert [r["total"] for r in sums] == [v * (v + 1) // 2 for v in range(1, 101)]


def test_filters_on_listing_rows(spark):
    rows = [("1", "ESG Questionnaire", " completed "), ("2", "ESG Questionnaire ", "Completed"),
            ("3", "esg questionnaire", "APPROVED"), ("4", None, None)]
    df = spark.createDataFrame(rows, "id string, template_name string, status string")
    assert [r["id"] for r in projects.filter_template(df, "ESG Questionnaire").collect()] == ["1"]
    assert [r["id"] for r in projects.filter_template(df, None).collect()] == ["4"]
    assert sorted(r["id"] for r in projects.filter_status(df, "Completed, approved").collect()) \
        == ["1", "2", "3"]


def test_first_project_per_archive(spark):
    m = members_of(spark, [(1, "projects.json", 0, [
        {"id": 1, "entity_id": 1, "template_name": "Infrastructure Annual Review 2026",
         "status": "Completed"},
        {"id": 2, "entity_id": 1, "template_name": "Infrastructure Annual Review",
         "status": " completed"},
        {"id": 3, "entity_id": 1, "template_name": "Infrastructure Annual Review",
         "status": "Completed"}])])
    got = exp.first_project(m, "Infrastructure Annual Review").collect()
    assert [(r["record_pos"], r["id"]) for r in got] == [(1, 2)]


def test_read_archives_and_text_files(spark, tmp_path):
    import io
    import zipfile
    from questionnaire_spark.sources.archives import read_archives, read_text_files
    for name, entries in {"b.zip": [("projects.json", b"[]"), ("1_A/notes/n.txt", b"x")],
                          "a.zip": [("projects.json", b'[{"id": 1}]')],
                          "c.zip": [("ignored.txt", b"")]}.items():
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            for member, data in entries:
                zf.writestr(member, data)
        (tmp_path / name).write_bytes(buf.getvalue())
    (tmp_path / "readme.txt").write_text("line one\nline two\n")
    ids = spark.createDataFrame([("a.zip", 2), ("b.zip", 1)], "archive string, export_id bigint")
    rows = read_archives(spark, str(tmp_path), ids).orderBy("export_id", "member_pos").collect()
    assert [(r["export_id"], r["member"], r["member_pos"], bytes(r["content"])) for r in rows] == [
        (1, "projects.json", 0, b"[]"), (1, "1_A/notes/n.txt", 1, b"x"),
        (2, "projects.json", 0, b'[{"id": 1}]')]
    texts = read_text_files(spark, str(tmp_path / "readme.txt")).collect()
    assert texts[0]["text"] == "line one\nline two\n"


def test_nest_responses(spark):
    m = members_of(spark, [(1, "5_A/responses/responses.json", 0, [
        {"project_id": 5, "section_id": 2, "response": [{"question_id": 1}]},
        {"project_id": 5, "section_id": 1, "response": []},
        {"project_id": 6, "response": None}])])
    nested = {r["project_id"]: r for r in
              answers.nest_responses(records.response_record_rows(m)).collect()}
    assert [x["section_id"] for x in nested[5]["responses"]] == [2, 1]
    assert len(nested[6]["responses"]) == 1


def test_completion_times(spark):
    d = dt.date
    rows = [("T", d(2025, 1, 1), d(2025, 1, 11)), ("T", d(2025, 1, 1), d(2025, 1, 3)),
            ("T", d(2025, 2, 1), d(2025, 1, 1)), ("T", None, d(2025, 1, 1)),
            (None, d(2025, 1, 1), d(2025, 1, 2))]
    df = spark.createDataFrame(rows, "template_name string, started_at date, completed_at date")
    got = {r["template_name"]: r for r in projects.completion_times(df).collect()}
    t = got["T"]
    assert (t["n_projects"], t["n_completed"], t["n_inconsistent"]) == (4, 3, 1)
    assert t["mean_days"] == 6.0 and t["median_days"] == 2 and t["p90_days"] == 10
    assert got[None]["median_days"] == 1
