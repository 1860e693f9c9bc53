"""Input that nearly fits: all rows here are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from questionnaire_spark.operators import answers, projects, records, snapshots
from questionnaire_spark.sinks.column_json import read_column_json, write_column_json

MEMBER = ("export_id long, archive string, member string, member_pos int, modified_at timestamp, "
          "content binary")


def members(spark, *contents, name="7_A/responses/responses.json"):
    rows = [(1, "a.zip", name, k, None, c.encode()) for k, c in enumerate(contents)]
    return spark.createDataFrame(rows, MEMBER)


def response_file(*items):
    return json.dumps([{"project_id": 7, "response": list(items)}])


def test_text_after_the_array_and_single_quotes_are_malformed(spark):
    good = response_file({"question_id": 1})
    df = members(spark, good, good + good, "[{'project_id': 7}]", "[]", f" {good}\n")
    assert sorted(r.member_pos for r in records.malformed_members(df).collect()) == [1, 2]
    assert {r.member_pos for r in records.response_records(df).collect()} == {0, 4}


def test_members_are_parsed_once(spark):
    df = records.response_record_rows(members(spark, response_file()))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_bad_keys_of_a_long_list(spark):
    listed = [{"id": "x" if k % 1000 == 0 else k, "entity_id": 1, "note": "n" * 100}
              for k in range(20_000)]
    df = members(spark, json.dumps(listed), name="projects.json")
    assert records.bad_keys(df).count() == 20


def test_lists_with_null_are_no_string_lists(spark):
    values = ['["a", null]', '["a", "b"]', "[]", "[null]"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.l for r in df.select(answers.json_string_array(F.col("v")).alias("l")).collect()]
    assert got == [None, ["a", "b"], [], None]


def test_late_archive_does_not_undo_newer_records(spark):
    record = ("export_id long, record_pos int, id long, entity_id long, entity_name string, "
              "template_name string, status string, created_at date, started_at date, "
              "completed_at date")

    def archive(export_id, status):
        return spark.createDataFrame(
            [(export_id, 0, 7, 1, "A", "T", status, None, None, None)], record)

    new, late = archive(5, "Completed"), archive(3, "Started")
    after = snapshots.merge_records(late, snapshots.merge_records(new))
    assert [r.status for r in after.collect()] == ["Completed"]


def test_column_json_keeps_unusual_line_ends(spark, tmp_path):
    rows = [("1", "a b"), ("2", "a\u0085b"), ("3", 'say "x"\r\n\\'), ("4", None)]
    write_column_json(spark.createDataFrame(rows, "id string, name string"), f"{tmp_path}/d", "id")
    back = read_column_json(spark, f"{tmp_path}/d", "id string, name string")
    assert sorted(map(tuple, back.collect())) == rows


def test_listing_rows_are_typed_or_rejected(spark):
    ids = ["", "12.0", "1e3", "12 3", "n/a", "99999999999999999999", " 123 ", "-5"]
    names = ("entity_id", "entity_name", "template_name", "status", "created_at", "started_at",
             "completed_at", "custom_fields")
    df = spark.createDataFrame(
        [(1, None, k, i, *[None] * len(names)) for k, i in enumerate(ids)],
        "pull_id long, pulled_at timestamp, record_pos int, id string, "
        + ", ".join(f"{n} string" for n in names))
    assert [r.id for r in projects.listing_rejects(df).collect()] == ids[:6]
    assert [r.id for r in projects.listing_typed(df).collect()] == [123, -5]
