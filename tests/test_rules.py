"""Grid, typing and answer-level jobs against the plain-Python rules in ``tests.brute``."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from questionnaire_spark.plans import queries as q
from tests import brute
from tests.compare import _norm
from tests.conftest import tables_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    path = os.path.join(tables_root(), request.param)
    return path, brute.members(path)


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _spark_bag(df, cols):
    return _bag(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def assert_bags(got, want):
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}")


CELL_COLS = ["export_id", "member_pos", "record_pos", "answer_pos", "project_id", "question_id",
             "row_pos", "row_label", "column_pos", "column_name", "cell"]


TYPED_COLS = ["value_text", "value_date", "value_integer", "value_number", "value_bool",
              "value_list", "value_min", "value_max"]
KEY = ["export_id", "member_pos", "record_pos", "answer_pos"]


def test_typed_answers(spark, landed):
    path, rows = landed
    cols = KEY + ["project_id", "question_id", "response_type", "value"] + TYPED_COLS
    want = []
    for a in brute.answers(rows):
        t = brute.typed(a)
        want.append(tuple(a[c] for c in cols[:8]) + tuple(t[c] for c in TYPED_COLS))
    assert_bags(_spark_bag(q.typed_answers(spark, path), cols), _bag(want))


def test_typed_answer_rejects(spark, landed):
    path, rows = landed
    cols = KEY + ["project_id", "question_id", "response_type", "value", "target"]
    want = []
    for a in brute.answers(rows):
        target = brute.rejected(a, brute.typed(a))
        if target:
            want.append(tuple(a[c] for c in cols[:8]) + (target,))
    assert_bags(_spark_bag(q.typed_answer_rejects(spark, path), cols), _bag(want))


def test_response_type_profile(spark, landed):
    path, rows = landed
    stats: dict = {}
    for a in brute.answers(rows):
        s = stats.setdefault(a["response_type"], [0, 0, 0])
        s[0] += 1
        s[1] += a["value"] is None
        s[2] += brute.rejected(a, brute.typed(a)) is not None
    want = [(k, *v) for k, v in stats.items()]
    cols = ["response_type", "n_answers", "n_null", "n_rejected"]
    assert_bags(_spark_bag(q.response_type_profile(spark, path), cols), _bag(want))


def test_choice_options(spark, landed):
    path, rows = landed
    want = []
    for a in brute.answers(rows):
        if a["response_type"] != "type_checkbox":
            continue
        options = brute.typed(a)["value_list"] or []
        for i, o in enumerate(options):
            want.append(tuple(a[c] for c in KEY + ["project_id", "question_id"]) + (i, o))
    cols = KEY + ["project_id", "question_id", "option_pos", "option"]
    assert_bags(_spark_bag(q.choice_options(spark, path), cols), _bag(want))


def test_repeated_response_records(spark, landed):
    path, rows = landed
    want = []
    for m, doc in brute.response_files(rows):
        seen: dict = {}
        for pos, rec in enumerate(doc or []):
            k = repr(_canonical(rec))
            if k in seen:
                want.append((m["export_id"], m["member_pos"], pos, seen[k]))
            else:
                seen[k] = pos
    cols = ["export_id", "member_pos", "record_pos", "first_pos"]
    assert_bags(_spark_bag(q.repeated_response_records(spark, path), cols), _bag(want))


def _canonical(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _canonical(x)) for k, x in v.items()))
    if isinstance(v, list):
        return ("[",) + tuple(_canonical(x) for x in v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def test_answer_changes(spark, landed):
    path, rows = landed
    ident = ("section_id", "subsection_id", "sequence_id", "question_id")
    state: dict = {}
    for a in brute.answers(rows):
        per = state.setdefault(a["project_id"], {}).setdefault(a["export_id"], {})
        k = tuple(a[c] for c in ident)
        pos = (a["member_pos"], a["record_pos"], a["answer_pos"])
        if k not in per or pos > per[k][0]:
            per[k] = (pos, a["value"], _canonical(a["table_data"]))
    want = []
    for pid, archives in state.items():
        order = sorted(archives)
        for prev, cur in zip(order, order[1:]):
            old, new = archives[prev], archives[cur]
            for k in set(old) | set(new):
                if k not in old:
                    change = "added"
                elif k not in new:
                    change = "removed"
                elif old[k][1:] != new[k][1:]:
                    change = "changed"
                else:
                    continue
                want.append((pid, cur, prev, *k, change,
                             old[k][1] if k in old else None, new[k][1] if k in new else None))
    cols = ["project_id", "export_id", "prev_export_id", *ident, "change", "old_value",
            "new_value"]
    assert_bags(_spark_bag(q.answer_changes(spark, path), cols), _bag(want))


def test_approx_distinct_answers(spark, landed):
    path, rows = landed
    latest = q.latest_answers(spark, path)
    exact: dict = {}
    for r in latest.select("question_id", "value").collect():
        if r["value"] is not None:
            exact.setdefault(r["question_id"], set()).add(r["value"])
    got = {r["question_id"]: r["distinct_values"]
           for r in q.approx_distinct_answers(spark, path).collect()}
    assert set(got) == set(exact)
    for qid, values in exact.items():
        n = len(values)
        if n < 20:
            assert got[qid] == n
        else:
            assert abs(got[qid] - n) <= 0.05 * n
