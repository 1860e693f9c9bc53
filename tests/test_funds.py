"""Fund data, store history and typing rules against plain-Python versions over the tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pyarrow.parquet as pq
import pytest

from questionnaire_spark.operators import funds, store_history
from questionnaire_spark.plans import load
from questionnaire_spark.plans import queries as q
from questionnaire_spark.sources import tables
from tests import brute

IDENTITY = ("section_id", "subsection_id", "sequence_id", "question_id")


@pytest.fixture(scope="module")
def folder(medium_tables):
    return medium_tables


@pytest.fixture(scope="module")
def landed(folder):
    return brute.members(folder)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def rows(df):
    return Counter(map(tuple, df.collect()))


def number(value):
    return None if value is None else Decimal(value).quantize(Decimal("1e-10"))


def plain_store(folder):
    store = {}
    for r in table(folder, "store_entities"):
        values = tuple(brute.leading_date(r[f]) if f.endswith("_at") else r[f]
                       for f in brute.PROJECT_FIELDS)
        store[r["PartitionKey"], r["RowKey"]] = (values, r["review_flag"])
    return store


def replayed(folder, landed):
    """The store after each archive, and all writes, by syncing one archive after another."""
    store, snapshot, writes, after = plain_store(folder), {}, Counter(), {}
    for version, records in brute.project_lists(landed):
        snapshot.update((r[0], r) for r in records)
        for record in snapshot.values():
            key = (str(record[1]), str(record[0]))
            old = store.get(key)
            if old is None or old[0] != record:
                writes[(version, *key, old is None, *record,
                        *(old or ((None,) * 8, None))[0], old[1] if old else None)] += 1
                store[key] = (record, None)
        after[version] = dict(store)
    return writes, after


def as_plain(df):
    return {(r.PartitionKey, r.RowKey): (tuple(r[f] for f in brute.PROJECT_FIELDS), r.review_flag)
            for r in df.collect()}


def test_store_history_and_the_store_at_any_version(spark, folder, landed):
    writes, after = replayed(folder, landed)
    found = q.store_history(spark, folder).cache()
    assert rows(found) == writes
    base = tables.store_entities(spark, folder)
    versions = sorted(after)
    for version in (versions[0], versions[len(versions) // 2], versions[-1]):
        assert as_plain(store_history.store_as_of(base, found, version)) == after[version]
    last = store_history.store_as_of(base, found)
    assert as_plain(store_history.store_before(last, found, versions[0])) == plain_store(folder)


def test_upsert_of_the_newest_archive(spark, folder, landed):
    store = plain_store(folder)
    *_, (_, newest) = brute.project_lists(landed)
    for record in {r[0]: r for r in newest}.values():
        store[str(record[1]), str(record[0])] = (record, None)
    assert as_plain(q.upsert_store(spark, folder)) == store


def rule_value(kind, value):
    text = (value or "").strip()
    if kind == "type_date":
        parts = (re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", text)
                 or re.fullmatch(r"(?P<d>\d{2})/(?P<m>\d{2})/(?P<y>\d{4})", text))
        named = parts and parts.groupdict()
        try:
            return parts and dt.date(*map(int, (named["y"], named["m"], named["d"]) if named
                                          else parts.groups()))
        except ValueError:
            return None
    if kind == "type_integer":
        return int(text.split(".")[0]) if re.fullmatch(r"[+-]?\d+(\.0+)?", text) else None
    if kind == "type_numeric":
        grouped = re.fullmatch(r"[+-]?\d{1,3}(,\d{3})+(\.\d*)?", text)
        return number(brute.plain_decimal(text.replace(",", "") if grouped else text))
    share = brute.plain_decimal(text.removesuffix("%"))
    return None if share is None else (share / 100).quantize(Decimal("1e-10"), ROUND_HALF_UP)


TARGETS = {"type_date": "value_date", "type_integer": "value_integer",
           "type_numeric": "value_number", "type_percentage": "value_number"}


def test_typing_rules_of_the_caller(spark, folder, landed):
    want = {}
    for a in brute.answers(landed):
        typed = brute.typed(a)
        if a["response_type"] in TARGETS:
            typed = dict.fromkeys(typed) | {
                TARGETS[a["response_type"]]: rule_value(a["response_type"], a["value"])}
        want[a["export_id"], a["member_pos"], a["record_pos"], a["answer_pos"]] = {
            k: number(v) if isinstance(v, Decimal) else v for k, v in typed.items()}
    got = {tuple(r)[:4]: {k: r[k] for k in r.asDict() if k in want[tuple(r)[:4]]}
           for r in q.typed_by_rules(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("kind, value, want", [
    ("type_date", " 01/05/2023 ", dt.date(2023, 5, 1)), ("type_date", "31/02/2023", None),
    ("type_date", "1/5/2023", None), ("type_integer", "42.0", 42), ("type_integer", "42.5", None),
    ("type_numeric", "1,250.00", Decimal("1250")), ("type_numeric", "1,25", None),
    ("type_percentage", "12.5%", Decimal("0.125")),
    ("type_percentage", "0.00000001", Decimal("0.0000000001"))])
def test_single_rules(spark, kind, value, want):
    from questionnaire_spark.operators.answers import typed_columns
    df = spark.createDataFrame([(kind, value), ("other", value)], "response_type string, value string")
    ruled, other = typed_columns(df, q.MANAGER_RULES).collect()
    assert ruled[TARGETS[kind]] == want
    assert all(other[c] is None for c in set(TARGETS.values()))


def test_unknown_target_of_a_rule_is_an_error(spark):
    from questionnaire_spark.operators.answers import typed_columns
    df = spark.createDataFrame([("x", "y")], "response_type string, value string")
    with pytest.raises(ValueError, match="value_colour"):
        typed_columns(df, {"x": ("value_colour", lambda c: c)})


def test_track_record(spark, folder, landed):
    done, figures = brute.completed(landed), defaultdict(dict)
    for a in sorted((a for a in brute.latest_answers(landed) if a["project_id"] in done
                     and a["response_type"] in brute.SERIES),
                    key=lambda a: (a["record_pos"], a["answer_pos"])):
        age, record = done[a["project_id"]]
        for _, label, _, header, cell in brute.table_cells(a["table_data"]) or []:
            if brute.plain_decimal(cell) is not None:
                figures[record[1], a["question_id"], label, header][age] = number(
                    brute.plain_decimal(cell))
    assert rows(q.track_record(spark, folder)) == Counter(
        (*key, by_age[max(by_age)], max(by_age)[1], len(by_age), len(set(by_age.values())) > 1)
        for key, by_age in figures.items())


def last_by_project(landed):
    """Per completed project its last answer to each question."""
    done, found = brute.completed(landed), defaultdict(dict)
    for a in sorted(brute.latest_answers(landed), key=lambda a: (a["record_pos"], a["answer_pos"])):
        if a["project_id"] in done:
            found[a["project_id"]][tuple(a[k] for k in IDENTITY)] = a
    return done, found


def plain_current(landed):
    done, found = last_by_project(landed)
    newest = {}
    for project, (age, record) in done.items():
        newest[record[1], record[3]] = max(newest.get((record[1], record[3]), age), age)
    return {(*pair, *key): a for pair, (_, project) in newest.items()
            for key, a in found[project].items()}


def test_fund_data_load(spark, folder, landed, tmp_path):
    names = {p["product_id"]: p["name"] for p in table(folder, "products")}
    current = plain_current(landed)
    members, products = tables.export_members(spark, folder), tables.products(spark, folder)
    root = str(tmp_path)
    loaded = load.load_fund_data(spark, members, products, root)
    assert rows(loaded.answers.drop("text", "value")) == Counter(
        (*key, a["project_id"], names.get(key[0]), a["response_type"]) for key, a in current.items())
    assert rows(loaded.answers.where("response_type = 'type_text'").select("text", "value")) == Counter(
        (a["text"], a["value"]) for a in current.values() if a["response_type"] == "type_text")
    assert {r.entity_id for r in loaded.funds.collect()} == {key[0] for key in current}
    assert {r.question_id for r in loaded.questions.collect()} == {key[5] for key in current}
    assert rows(loaded.holdings.select("entity_id", "question_id", "row_label", "column_name",
                                       "cell")) == Counter(
        (key[0], key[5], label, header, cell) for key, a in current.items()
        if a["response_type"] in brute.GRID
        for _, label, _, header, cell in brute.table_cells(a["table_data"]) or [])

    # a run that fails after its first table leaves the version before as the current one
    load.VersionedTable(spark, f"{root}/funds").append_version(spark.range(1))
    assert load.current_fund_data(spark, root).funds.count() == loaded.funds.count()
    again = load.load_fund_data(spark, members.limit(0), products, root)
    assert again.answers.count() == again.funds.count() == 0


def test_year_on_year_answers(spark, folder, landed):
    done, found = last_by_project(landed)
    pairs = defaultdict(list)
    for project in found:
        age, record = done[project]
        pairs[record[1], record[3]].append(age)
    want = Counter()
    for pair, ages in pairs.items():
        for (_, old), (_, new) in zip(sorted(ages), sorted(ages)[1:]):
            for key in found[old].keys() | found[new].keys():
                a, b = found[old].get(key), found[new].get(key)
                change = ("added" if a is None else "removed" if b is None else "changed"
                          if (a["value"], a["table_data"]) != (b["value"], b["table_data"]) else None)
                if change:
                    want[(*pair, new, old, *key, change)] += 1
    got = q.year_on_year_answers(spark, folder)
    assert rows(got.drop("old_value", "new_value")) == want


def test_peer_ranks(spark, folder, landed):
    classes = {p["product_id"]: p["asset_class"] for p in table(folder, "products")}
    peers = defaultdict(dict)
    for key, a in plain_current(landed).items():
        typed = brute.typed(a)
        value = number(typed["value_number"] if typed["value_integer"] is None
                       else typed["value_integer"])
        if a["response_type"] in funds.NUMBER_TYPES and value is not None and key[0] in classes:
            peers[classes[key[0]], *key[1:]][key[0]] = value
    assert rows(q.peer_ranks(spark, folder)) == Counter(
        (fund, *group[1:], group[0], value, len(known),
         1 + sum(v > value for v in known.values()), float(median(known.values())))
        for group, known in peers.items() for fund, value in known.items())


@pytest.mark.parametrize("values", [[5], [1, 2], [3, 3, 3, 1], list(range(40)) * 5, [2, 2, 1, 1]])
def test_ranks_within_one_large_group_and_a_small_one(spark, values):
    rows_ = [(k, "Equity", None, 1, None, 2, 3, Decimal(v)) for k, v in enumerate(values)]
    rows_.append((-1, "Debt", "T", 1, 1, 2, 3, Decimal(7)))
    df = spark.createDataFrame(rows_, "entity_id long, asset_class string, template_name string, "
                               "section_id long, subsection_id long, sequence_id long, "
                               "question_id long, number decimal(38,10)")
    got = {r.entity_id: (r.n_funds, r["rank"], r["median"]) for r in funds.peer_ranks(df).collect()}
    assert got == {-1: (1, 1, 7.0)} | {
        k: (len(values), 1 + sum(o > v for o in values), float(median(values)))
        for k, v in enumerate(values)}
