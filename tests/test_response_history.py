"""The response history in one file; the records are made up for the tests."""

from __future__ import annotations

import json

import pytest

from questionnaire_spark.plans import history

ANSWER = {"question_id": " 3 ", "response_type": "type_text", "value": 'a },{ "b" ]\n'}
RECORDS = [
    {"project_id": 1, "section_id": "4", "response": [ANSWER, 5, {"value": {"x": [1]}}]},
    {"project_id": "none", "response": [ANSWER]},
    {"project_id": " 2 ", "entity_name": "é", "response": []},
    {"project_id": 2, "response": [{"value": None, "section_id": 8, "table_data": "{}"}]},
    {"project_id": 1, "section_id": "4", "response": [ANSWER]},
]
WANT = [(0, 0, 1, 4, 3, ANSWER["value"]), (0, 1, 1, 4, None, None), (0, 2, 1, 4, None, '{"x":[1]}'),
        (3, 0, 2, 8, None, None), (4, 0, 1, 4, 3, ANSWER["value"])]


@pytest.mark.parametrize("indent, size", [(None, 50), (2, 333), (None, None)])
def test_positions_and_values(spark, tmp_path, indent, size):
    (tmp_path / "history.json").write_text(json.dumps(RECORDS, indent=indent))
    root = str(tmp_path / "tables")
    found = history.load_response_history(spark, str(tmp_path / "history.json"), root, size)
    assert sorted((r.record_pos, r.answer_pos, r.project_id, r.section_id, r.question_id, r.value)
                  for r in found.collect()) == WANT
    rejects = history.HistoryTables(spark, root).rejects.read()
    assert [tuple(r) for r in rejects.collect()] == [(1, "none")]


@pytest.mark.parametrize("text", [json.dumps(RECORDS)[:-1], json.dumps(RECORDS)[:90], '{"a":{"b":1}}',
                                  "[1]", json.dumps(RECORDS) + "[]"])
def test_an_unreadable_document_leaves_the_table_as_it_was(spark, tmp_path, text):
    root = str(tmp_path / "tables")
    (tmp_path / "good").write_text(json.dumps(RECORDS))
    history.load_response_history(spark, str(tmp_path / "good"), root)
    (tmp_path / "bad").write_text(text)
    with pytest.raises(Exception):
        history.load_response_history(spark, str(tmp_path / "bad"), root, 64)
    tables = history.HistoryTables(spark, root)
    assert tables.answers.versions() == [0] and tables.answers.read().count() == len(WANT)


def test_an_empty_history_and_a_missing_one(spark, tmp_path):
    (tmp_path / "empty").write_text(" [ ] ")
    assert history.load_response_history(spark, str(tmp_path / "empty"), str(tmp_path / "t")).count() == 0
    with pytest.raises(FileNotFoundError):
        history.load_response_history(spark, str(tmp_path / "none"), str(tmp_path / "t"))


def test_both_tables_are_made_from_records_parsed_once(spark, tmp_path, monkeypatch):
    plans, write = [], history.VersionedTable.write

    def noted(self, df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(self, df, *args)

    monkeypatch.setattr(history.VersionedTable, "write", noted)
    (tmp_path / "history").write_text(json.dumps(RECORDS))
    history.load_response_history(spark, str(tmp_path / "history"), str(tmp_path / "t"))
    assert len(plans) == 2 and not any("from_json" in plan for plan in plans)
