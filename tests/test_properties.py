"""Property tests: random made-up response files, Spark against the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from questionnaire_spark import schemas
from questionnaire_spark.operators import answers, snapshots
from tests.compare import _norm

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.text(max_size=6), st.sampled_from([" 7 ", "7.0", "n/a", "1,250.00"]))
ids = st.one_of(st.integers(1, 5), st.sampled_from([" 3 ", "4", "x", None, 2.5]))
tables = st.one_of(
    st.none(), st.text(max_size=3),
    st.fixed_dictionaries(
        {"columns": st.lists(st.one_of(st.none(), st.sampled_from(["A", "B", "None of these"])),
                             max_size=4)},
        optional={"rows": st.lists(st.text(max_size=2), max_size=2),
                  "r1": st.one_of(scalars, st.lists(scalars, max_size=5)),
                  "r2": st.lists(scalars, max_size=5)}))
answer = st.fixed_dictionaries(
    {"question_id": ids},
    optional={"value": st.one_of(scalars, st.lists(st.text(max_size=3), max_size=3)),
              "response_type": st.sampled_from(["type_grid", "type_text", "type_checkbox",
                                                "type_dynamicgrid"]),
              "table_data": tables, "section_id": ids})
record = st.fixed_dictionaries(
    {"project_id": ids},
    optional={"response": st.lists(answer, max_size=4), "section_id": ids,
              "entity_name": st.text(max_size=4)})
files = st.lists(st.lists(record, max_size=4), min_size=1, max_size=3)


def _members(spark, docs, partitions):
    rows = [(1, "a.zip", f"{i}_X/responses/responses.json", i, TS, json.dumps(d).encode())
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, schemas.EXPORT_MEMBERS).repartition(partitions)


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


project = st.fixed_dictionaries({"id": st.integers(1, 6), "entity_id": st.integers(1, 3)},
                                optional={"status": st.sampled_from(["A", "B", None])})


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(lists=st.lists(st.lists(project, max_size=5), min_size=1, max_size=4),
       partitions=st.integers(1, 4))
def test_last_record_wins_whatever_the_partitioning(spark, lists, partitions):
    rows = [(e, f"{e}.zip", "projects.json", 0, TS, json.dumps(lst).encode())
            for e, lst in enumerate(lists)]
    m = spark.createDataFrame(rows, schemas.EXPORT_MEMBERS).repartition(partitions)
    got = {r["id"]: (r["entity_id"], r["status"]) for r in snapshots.merge_snapshots(m).collect()}
    want = {}
    for lst in lists:
        for p in lst:
            want[p["id"]] = (p["entity_id"], p.get("status"))
    assert got == want
