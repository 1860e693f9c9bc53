"""Plain-Python statements of the parsing, grid and typing rules, for cross-checks.

Each function reads the landed export_members table with pyarrow and applies
the rules directly to Python's own JSON parse, one member at a time. They
are slow and single-process on purpose: they share no code with the Spark
operators and serve only to check them on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

INT_TEXT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
DATE_PREFIX = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})")
PLAIN_DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
GRID = ("type_grid", "type_dynamicgrid")
SERIES = ("type_aumtable", "type_returntable")
RESERVED = ("columns", "column_types", "column_options", "rows")
TEXT_TYPES = ("type_text", "type_textmultiline", "type_textemail", "type_textphone",
              "type_identifier", "type_dropdown")
BOOL_TYPES = ("type_boolean", "type_noplus", "type_booleanplus")
LIST_TYPES = ("type_checkbox", "type_attachment")


def members(tables_dir: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, "export_members.parquet")).to_pylist()


def as_text(v):
    """A JSON string's content, other JSON as its text, null as None."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


def key(v):
    """The integer rule for keys."""
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and INT_TEXT.match(v):
        n = int(INT_TEXT.match(v).group(1))
    else:
        return None
    return n if -2**63 <= n < 2**63 else None


def leading_date(v):
    if not isinstance(v, str) or not DATE_PREFIX.match(v):
        return None
    try:
        return dt.date.fromisoformat(DATE_PREFIX.match(v).group(1))
    except ValueError:
        return None


def parse_member(m) -> list | None:
    try:
        doc = json.loads(m["content"].decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, list) or not all(isinstance(e, dict) for e in doc):
        return None
    return doc


def response_files(rows):
    for m in rows:
        if m["member"].endswith("responses.json"):
            yield m, parse_member(m)


def answers(rows):
    """(key tuple, answer dict with parent fields) for every answer of good records."""
    out = []
    for m, doc in response_files(rows):
        if doc is None:
            continue
        for rpos, rec in enumerate(doc):
            pid = key(rec.get("project_id"))
            if pid is None:
                continue
            resp = rec.get("response")
            if not isinstance(resp, list):
                continue
            for apos, a in enumerate(resp):
                a = a if isinstance(a, dict) else {}

                def sec(name, cast=as_text):
                    own = cast(rec.get(name))
                    return own if own is not None else cast(a.get(name))
                out.append({
                    "export_id": m["export_id"], "member_pos": m["member_pos"],
                    "member": m["member"], "record_pos": rpos, "answer_pos": apos,
                    "project_id": pid, "entity_name": as_text(rec.get("entity_name")),
                    "section_id": sec("section_id", key), "section_name": sec("section_name"),
                    "subsection_id": sec("subsection_id", key),
                    "subsection_name": sec("subsection_name"),
                    "sequence_id": key(a.get("sequence_id")),
                    "question_id": key(a.get("question_id")),
                    "response_type": as_text(a.get("response_type")),
                    "text": as_text(a.get("text")), "value": as_text(a.get("value")),
                    "table_data": a.get("table_data"), "has_table": "table_data" in a,
                })
    return out


def table_cells(td):
    """Cells (row_pos, label, column_pos, header, cell) of a table object, or None."""
    if not isinstance(td, dict) or not isinstance(td.get("columns"), list):
        return None
    headers = [as_text(h) for h in td["columns"]]
    cells = []
    labels = [k for k in td if k not in RESERVED]
    for rpos, label in enumerate(labels):
        row = td[label]
        values = row if isinstance(row, list) else [row] * len(headers)
        for cpos, h in enumerate(headers):
            if h is None:
                continue
            cell = as_text(values[cpos]) if cpos < len(values) else None
            cells.append((rpos, label, cpos, h, cell))
    return cells


def grid_cells(rows, types=GRID, table_of=None):
    out = []
    for a in answers(rows):
        if a["response_type"] not in types:
            continue
        td = table_of(a) if table_of else a["table_data"]
        for rpos, label, cpos, h, cell in table_cells(td) or []:
            out.append((a["export_id"], a["member_pos"], a["record_pos"], a["answer_pos"],
                        a["project_id"], a["question_id"], rpos, label, cpos, h, cell))
    return out


def grid_first_per_question(rows):
    first = {}
    for a in answers(rows):
        k = (a["export_id"], a["member_pos"], a["question_id"])
        pos = (a["record_pos"], a["answer_pos"])
        if k not in first or pos < first[k][0]:
            first[k] = (pos, a["table_data"])
    return grid_cells(rows, table_of=lambda a: first[(a["export_id"], a["member_pos"],
                                                      a["question_id"])][1])


def grid_rejects(rows):
    out = []
    for a in answers(rows):
        if a["response_type"] not in GRID:
            continue
        td = a["table_data"]
        reason = ("no_table" if td is None else "not_object" if not isinstance(td, dict)
                  else "no_columns" if not isinstance(td.get("columns"), list) else None)
        if reason:
            out.append((a["export_id"], a["member_pos"], a["record_pos"], a["answer_pos"],
                        a["project_id"], a["question_id"], reason))
    return out


def plain_decimal(text):
    if text is None:
        return None
    t = text.strip()
    if not PLAIN_DECIMAL.match(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def _json(value):
    try:
        return json.loads(value)
    except (TypeError, ValueError):
        return None


def typed(a):
    rt, v = a["response_type"], a["value"]
    out = dict.fromkeys(("value_text", "value_date", "value_integer", "value_number",
                         "value_bool", "value_list", "value_min", "value_max"))
    if rt in TEXT_TYPES:
        out["value_text"] = v
    elif rt == "type_date" and v is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            out["value_date"] = dt.date.fromisoformat(v)
        except ValueError:
            pass
    elif rt == "type_integer" and v is not None:
        out["value_integer"] = key(v)
    elif rt == "type_numeric":
        out["value_number"] = plain_decimal(v)
    elif rt == "type_percentage" and v is not None:
        t = v.strip()
        out["value_number"] = plain_decimal(t[:-1] if t.endswith("%") else t)
    elif rt in BOOL_TYPES and v is not None:
        t = v.strip().lower()
        out["value_bool"] = True if t in ("yes", "true") else False if t in ("no", "false") \
            else None
    elif rt in LIST_TYPES:
        parsed = _json(v)
        if isinstance(parsed, list) and all(isinstance(x, str) for x in parsed):
            out["value_list"] = parsed
    elif rt == "type_bookends":
        parsed = _json(v)
        if isinstance(parsed, list) and len(parsed) == 2 and all(
                isinstance(x, (int, float)) and not isinstance(x, bool) for x in parsed):
            out["value_min"], out["value_max"] = (Decimal(str(x)) for x in parsed)
    return out


TARGETS = {"type_date": "value_date", "type_integer": "value_integer",
           "type_numeric": "value_number", "type_percentage": "value_number",
           **{t: "value_bool" for t in BOOL_TYPES}, **{t: "value_list" for t in LIST_TYPES},
           "type_bookends": "value_min"}


def rejected(a, t) -> str | None:
    target = TARGETS.get(a["response_type"])
    if target is None or a["value"] is None or not a["value"].strip():
        return None
    if target == "value_min":
        return target if t["value_min"] is None or t["value_max"] is None else None
    return target if t[target] is None else None


PROJECT_FIELDS = ("id", "entity_id", "entity_name", "template_name", "status", "created_at",
                  "started_at", "completed_at")


def project_lists(rows):
    """(export_id, records) of each archive's chosen list, oldest archive first; records as tuples."""
    last = {}
    for m in sorted(rows, key=lambda m: (m["export_id"], m["member_pos"])):
        if m["member"].endswith("projects.json"):
            last[m["export_id"]] = m
    for export_id, m in sorted(last.items()):
        read = {"id": key, "entity_id": key} | dict.fromkeys(PROJECT_FIELDS[5:], leading_date)
        records = [tuple(read.get(f, as_text)(r.get(f)) for f in PROJECT_FIELDS)
                   for r in parse_member(m) or []]
        yield export_id, [r for r in records if r[0] is not None and r[1] is not None]


def snapshot(rows) -> dict[int, tuple]:
    return {r[0]: r for _, records in project_lists(rows) for r in records}


def latest_answers(rows):
    """Answers from each project's newest response file."""
    newest = {}
    for m, doc in response_files(rows):
        for record in doc or []:
            project = key(record.get("project_id"))
            if project is not None:
                newest[project] = max(newest.get(project, (-1, -1)), (m["export_id"], m["member_pos"]))
    return [a for a in answers(rows) if newest[a["project_id"]] == (a["export_id"], a["member_pos"])]


def completed(rows) -> dict[int, tuple]:
    """Completed projects: their age, which orders them, and their snapshot row."""
    return {i: ((r[7] or dt.date.min, i), r) for i, r in snapshot(rows).items()
            if r[4] is not None and r[4].strip().lower() == "completed"}
