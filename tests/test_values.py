"""Values of listing, quarantine and wide-table jobs, against plain-Python versions."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from questionnaire_spark.operators import records
from questionnaire_spark.operators.exports import load_rejects
from questionnaire_spark.plans import queries as q
from tests import brute
from tests.test_odd_input import members, response_file


@pytest.fixture(scope="module")
def landed(medium_tables):
    return brute.members(medium_tables)


def decoded(content):
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


def test_load_rejects(spark, medium_tables, landed):
    want = Counter()
    for m in landed:
        fields = (("id", "entity_id") if m["member"].endswith("projects.json")
                  else ("project_id",) if m["member"].endswith("responses.json") else ())
        found = brute.parse_member(m) if fields else []
        if found is None:
            want[m["export_id"], m["member_pos"], None, "malformed"] += 1
        want.update((m["export_id"], m["member_pos"], pos, f"bad_{f}") for pos, r in enumerate(found or [])
                    for f in fields if brute.key(r.get(f)) is None)
    assert Counter(tuple(r)[:4] for r in q.load_rejects(spark, medium_tables).collect()) == want


def test_load_rejects_tell_the_raw_key(spark):
    df = members(spark, '[{"id": "x", "entity_id": 1}, {"id": 2, "entity_id": null}, {"entity_id": 3}]',
                 "[]", "[", name="projects.json")
    assert {tuple(r)[1:] for r in load_rejects(df).collect()} == {
        (0, 0, "bad_id", '"x"'), (0, 1, "bad_entity_id", "null"), (0, 2, "bad_id", None),
        (2, None, "malformed", None)}


def test_template_missing_files(spark, medium_tables, landed):
    last = {r[0]: (export_id, r) for export_id, found in brute.project_lists(landed) for r in found}
    readable = {(m["export_id"], m["member"]) for m, doc in brute.response_files(landed)
                if doc and any(brute.key(r.get("project_id")) is not None for r in doc)}
    want = {i for i, (export_id, r) in last.items()
            if r[3] == q.INFRA_TEMPLATE and (r[4] or "").strip().lower() == "completed"
            and (export_id, f"{i}_{(r[2] or '').replace(' ', '')}/responses/responses.json") not in readable}
    assert {r.id for r in q.template_missing_files(spark, medium_tables).collect()} == want


def test_second_value_after_the_array_and_nan_are_malformed(spark):
    good = response_file({"question_id": 1})
    df = members(spark, good, good + ',"x":' + good, f"{good},{good}", '[{"project_id": NaN}]', "[]")
    assert sorted(r.member_pos for r in records.malformed_members(df).collect()) == [1, 2, 3]
