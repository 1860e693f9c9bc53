"""Reports over current fund data against plain-Python versions over the tables."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from statistics import stdev

import pytest

from questionnaire_spark.operators import fund_reports
from questionnaire_spark.plans import queries as q
from questionnaire_spark.sources import tables
from tests import brute
from tests.test_funds import last_by_project, plain_current, rows, table


@pytest.fixture(scope="module")
def landed(medium_tables):
    return brute.members(medium_tables)


def close(got, want):
    """Equal keys, and numbers equal but for rounding."""
    assert got.keys() == want.keys()
    for key, values in got.items():
        for a, b in zip(values, want[key], strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), key


def plain_performance(rates):
    """Figures of a series {year: percent}."""
    last = first = max(rates)
    while first - 1 in rates:
        first -= 1
    run = [max(-100.0, rates[y]) for y in range(first, last + 1)]
    levels = [1.0]
    for r in run:
        levels.append(levels[-1] * (1 + r / 100))
    fall = max(1 - b / a if a else 0 for k, a in enumerate(levels) for b in levels[k:])
    return (first, last, 100 * (levels[-1] - 1), 100 * (levels[-1] ** (1 / len(run)) - 1),
            stdev(run) if len(run) > 1 else None, 100 * max(0, fall))


def test_fund_performance(spark, medium_tables, landed):
    done, figures = brute.completed(landed), defaultdict(dict)
    for a in sorted(brute.latest_answers(landed), key=lambda a: (a["record_pos"], a["answer_pos"])):
        if a["project_id"] not in done or a["response_type"] != "type_returntable":
            continue
        age, record = done[a["project_id"]]
        for _, label, _, header, cell in brute.table_cells(a["table_data"]) or []:
            value = brute.plain_decimal(cell)
            if value is not None and re.fullmatch("[0-9]{4}", header):
                figures[record[1], a["question_id"], label].setdefault(int(header), {})[age] = value
    want = {key: plain_performance({y: float(v[max(v)]) for y, v in years.items()})
            for key, years in figures.items()}
    assert want
    close({tuple(r)[:3]: tuple(r)[3:] for r in q.fund_performance(spark, medium_tables).collect()},
          want)


@pytest.mark.parametrize("rates", [
    {2020: 5.0}, {2019: 3.0, 2021: -10.0, 2022: 20.0}, {2020: -250.0, 2021: 50.0},
    {2018: 10.0, 2019: -50.0, 2020: 40.0, 2021: -5.5}, {9: 1.0, 10: 0.0}])
def test_performance_of_made_up_series(spark, monkeypatch, rates):
    figures = spark.createDataFrame(
        [(1, None, "Fund", f"{y:04}", r) for y, r in rates.items()]
        + [(1, None, "Fund", other, 99.0) for other in ("2023\n", "FY24", "20233", None)],
        "entity_id long, question_id long, row_label string, column_name string, value_number double")
    monkeypatch.setattr(fund_reports.funds, "track_record", lambda members, types: figures)
    [row] = fund_reports.fund_performance(None).collect()
    close({1: tuple(row)[3:]}, {1: plain_performance(rates)})


def test_shared_holdings(spark, medium_tables, landed):
    firms, held = defaultdict(set), defaultdict(set)
    for p in table(medium_tables, "products"):
        firms[p["product_id"]].add(p["firm_id"])
    for key, a in plain_current(landed).items():
        if a["response_type"] in brute.GRID:
            for _, label, *_ in brute.table_cells(a["table_data"]) or []:
                held[" ".join(label.split()).lower()].add(key[0])
    want = Counter((asset, fund, len(own), len(set().union(*(firms[f] for f in own)) - {None}))
                   for asset, own in held.items() if asset and len(own) > 1 for fund in own)
    assert want
    assert rows(q.shared_holdings(spark, medium_tables)) == want


def test_asset_names(spark):
    df = spark.createDataFrame([(" ÉTÉ  \t Fund\n",), (" ",)], "label string")
    assert [r[0] for r in df.select(fund_reports.asset_name(df.label)).collect()] == ["été fund", ""]


def test_unanswered_questions(spark, medium_tables, landed):
    done, found = last_by_project(landed)
    filled = {project: {k for k, a in own.items()
                        if (a["value"] or "").strip() or a["response_type"] in brute.GRID + brute.SERIES}
              for project, own in found.items()}
    asked = defaultdict(Counter)
    for project, own in found.items():
        asked[done[project][1][3]].update({k: k in filled[project] for k in own})
    want = Counter(
        (project, done[project][1][1], template, *key, "blank" if key in own else "absent", n)
        for project, own in found.items() for template in [done[project][1][3]]
        for key, n in asked[template].items() if key not in filled[project])
    assert want
    assert rows(q.unanswered_questions(spark, medium_tables)) == want


def plain_words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def test_search_answers(spark, medium_tables, landed):
    texts = {key: plain_words(a["value"]) for key, a in plain_current(landed).items()
             if a["response_type"] in fund_reports.TEXT_TYPES}
    texts = {key: w for key, w in texts.items() if w}
    mean = sum(map(len, texts.values())) / len(texts)
    terms, want = set(plain_words(q.SEARCH_TEXT)), {}
    holding = {t: sum(t in w for w in texts.values()) for t in terms}
    for key, w in texts.items():
        hits = [t for t in terms if t in w]
        if hits:
            want[key] = len(hits), sum(
                math.log(1 + (len(texts) - holding[t] + 0.5) / (holding[t] + 0.5))
                * 2.2 * w.count(t) / (w.count(t) + 0.3 + 0.9 * len(w) / mean) for t in hits)
    assert want
    close({tuple(r)[:6]: (r.n_matched, r.score)
           for r in q.search_answers(spark, medium_tables).collect()}, want)


def test_search_text_without_words_finds_nothing(spark, small_tables):
    members, products = tables.export_members(spark, small_tables), tables.products(spark, small_tables)
    assert fund_reports.search_answers(members, products, " -- ").count() == 0
    twice = fund_reports.search_answers(members, products, "AUDIT, policy audit!")
    once = fund_reports.search_answers(members, products, "policy audit")
    assert rows(twice) == rows(once)


def test_questionnaire_wide(spark, medium_tables, landed):
    want = defaultdict(dict)
    for key, a in plain_current(landed).items():
        if key[1] == q.ESG_TEMPLATE:
            name = "q_" + "_".join("none" if k is None else str(k) for k in key[2:])
            want[key[0]][name] = a["value"] if a["value"] is not None else a["table_data"]
    got = q.questionnaire_wide(spark, medium_tables)
    assert set(got.columns[3:]) == {name for own in want.values() for name in own}
    found = {r.entity_id: r.asDict() for r in got.collect()}
    assert found.keys() == want.keys()
    for fund, own in want.items():
        assert {name: parsed(found[fund][name]) for name in got.columns[3:]} == {
            name: parsed(own.get(name)) for name in got.columns[3:]}


def parsed(value):
    """Lists and tables as such, whether given as JSON text or not."""
    return json.loads(value) if isinstance(value, str) and value[:1] in ("[", "{") else value
