"""Reading from the questionnaire service: listings and export archives.

Two entry points, both running the network calls on executors:

* ``spark.read.format("questionnaire_service")`` (:class:`ServiceSource`), a
  Python data source for the firm, product and project listings. A project
  listing over a date window is split into one partition per date slice,
  so the slices are fetched in parallel; status, date window and date type
  are sent to the service, which applies them remotely.
* :func:`fetch_exports`, for export archives: each row of a requests
  DataFrame (a date window with filters, or a batch of project ids) is one
  call; the returned ZIP is expanded in the same task into one row per
  member (``mapInArrow``), so archives never pass through the Spark driver.

The transport is pluggable: ``transport`` names a class as ``module:Class``
and ``transport_options`` holds its keyword arguments as JSON. It is built
on the executor. :class:`HttpTransport` talks HTTP; callers bring the base
address and credentials. A transport has ``fetch``, which returns a response; with
``download``, which writes one to a file, no task holds a whole archive in memory.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import re
import shutil
import tempfile
import urllib.parse
import urllib.request
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LISTING_SCHEMA = "record_pos int, id string, listing string"
PROJECT_SCHEMA = ("slice_start string, slice_end string, record_pos int, id string, "
                  "entity_id string, entity_name string, template_name string, status string, "
                  "created_at string, started_at string, completed_at string, "
                  "custom_fields string")
MEMBER_SCHEMA = ("export_id bigint, archive string, member string, member_pos int, "
                 "modified_at timestamp, content binary")
PROJECT_FIELDS = ("id", "entity_id", "entity_name", "template_name", "status", "created_at",
                  "started_at", "completed_at")
_SPACE = re.compile(r"[ \t\n\r]*")
DATE_TYPES = ("created_at", "started_at", "completed_at", "updated_at")


class HttpTransport:
    """JSON-over-HTTP calls to the service; raises on any non-success status."""

    def __init__(self, base_url: str, headers: dict | None = None, timeout: float = 120.0):
        self.base_url = base_url.rstrip("/")
        self.headers = dict(headers or {})
        self.timeout = timeout

    def _open(self, method: str, resource: str, params: dict | None, body: dict | None):
        query = urllib.parse.urlencode({k: v for k, v in (params or {}).items() if v is not None})
        url = f"{self.base_url}/{resource}" + (f"?{query}" if query else "")
        data = json.dumps(body).encode() if body is not None else None
        headers = dict(self.headers)
        if data is not None:
            headers["Content-Type"] = "application/json"
        req = urllib.request.Request(url, data=data, method=method, headers=headers)
        return urllib.request.urlopen(req, timeout=self.timeout)

    def fetch(self, method: str, resource: str, params: dict | None = None,
              body: dict | None = None) -> bytes:
        with self._open(method, resource, params, body) as resp:
            return resp.read()

    def download(self, out: BinaryIO, method: str, resource: str, params: dict | None = None,
                 body: dict | None = None) -> None:
        with self._open(method, resource, params, body) as resp:
            shutil.copyfileobj(resp, out)


def load_transport(spec: str, options: str | None):
    module, _, name = spec.partition(":")
    cls = getattr(importlib.import_module(module), name)
    return cls(**json.loads(options or "{}"))


def check_date(text: str | None, name: str) -> str | None:
    """A request date must be a real YYYY-MM-DD (not merely shaped like one)."""
    if text is None:
        return None
    try:
        if len(text) != 10:
            raise ValueError
        return dt.date.fromisoformat(text).isoformat()
    except ValueError:
        raise ValueError(f"{name} must be a YYYY-MM-DD date, got {text!r}") from None


def normalise_status(status) -> str | None:
    if status is None:
        return None
    parts = status.split(",") if isinstance(status, str) else list(status)
    parts = [p.strip() for p in parts if p.strip()]
    return ",".join(parts) or None


def date_slices(start: str, end: str, days: int) -> list[tuple[str, str]]:
    """Consecutive inclusive windows of at most ``days`` days covering [start, end]."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out = []
    while lo <= hi:
        top = min(lo + dt.timedelta(days=days - 1), hi)
        out.append((lo.isoformat(), top.isoformat()))
        lo = top + dt.timedelta(days=1)
    return out


def listed_records(payload: bytes) -> Iterator:
    """The records of a JSON array, one at a time: only the array's text is held whole."""
    text = payload.decode(json.detect_encoding(payload), "surrogatepass")
    decode = json.JSONDecoder().raw_decode

    def after_space(at: int) -> int:
        return _SPACE.match(text, at).end()

    at = after_space(0)
    if not text.startswith("[", at):
        raise ValueError("the listing is not a JSON array")
    at = after_space(at + 1)
    more = not text.startswith("]", at)
    while more:
        record, end = decode(text, at)
        yield record
        at = after_space(end)
        more = text.startswith(",", at)
        if more:
            at = after_space(at + 1)
    if not text.startswith("]", at) or after_space(at + 1) < len(text):
        raise ValueError(f"the listing is not a JSON array beyond character {at}")


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, ensure_ascii=False)


@dataclass
class _Slice(InputPartition):
    start: str | None
    end: str | None


class _ServiceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.resource = options.get("resource", "projects")

    def partitions(self):
        start, end = self.options.get("start_date"), self.options.get("end_date")
        days = int(self.options.get("slice_days", "0") or 0)
        if self.resource == "projects" and start and end and days > 0:
            return [_Slice(a, b) for a, b in date_slices(start, end, days)]
        return [_Slice(start, end)]

    def read(self, partition: _Slice):
        transport = load_transport(self.options["transport"],
                                   self.options.get("transport_options"))
        if self.resource in ("firms", "products"):
            for pos, r in enumerate(listed_records(transport.fetch("GET", self.resource))):
                yield (pos, _text(r.get("id")) if isinstance(r, dict) else None,
                       json.dumps(r, ensure_ascii=False))
            return
        params = {"start_date": partition.start, "end_date": partition.end,
                  "status": self.options.get("status"),
                  "date_type": self.options.get("date_type")}
        for pos, r in enumerate(listed_records(transport.fetch("GET", "projects", params))):
            yield (partition.start, partition.end, pos,
                   *[_text(r.get(f)) for f in PROJECT_FIELDS], _text(r.get("custom_fields")))


class ServiceSource(DataSource):
    """``spark.read.format("questionnaire_service")`` over firms, products or projects.

    Options: ``resource`` (firms, products, projects), ``transport``,
    ``transport_options``; for projects also ``start_date``, ``end_date``
    (real dates), ``status`` (one or a comma list), ``date_type`` and
    ``slice_days`` (date-slice width per partition).
    """

    @classmethod
    def name(cls) -> str:
        return "questionnaire_service"

    def schema(self) -> str:
        return PROJECT_SCHEMA if self.options.get("resource", "projects") == "projects" \
            else LISTING_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        opts = dict(self.options)
        for name in ("start_date", "end_date"):
            if opts.get(name):
                opts[name] = check_date(opts[name], name)
        if opts.get("date_type") and opts["date_type"] not in DATE_TYPES:
            raise ValueError(f"unknown date_type {opts['date_type']!r}")
        if opts.get("status"):
            opts["status"] = normalise_status(opts["status"])
        return _ServiceReader(opts)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ServiceSource)


def read_listing(spark: SparkSession, resource: str, transport: str,
                 transport_options: dict | None = None, **filters) -> DataFrame:
    register(spark)
    reader = (spark.read.format(ServiceSource.name()).option("resource", resource)
              .option("transport", transport)
              .option("transport_options", json.dumps(transport_options or {})))
    for k, v in filters.items():
        if v is not None:
            reader = reader.option(k, str(v))
    return reader.load()


# ------------------------------------------------------------------ exports

EXPORT_REQUEST_FIELDS = ("export_id", "start_date", "end_date", "status", "date_type",
                         "exclude_documents", "exclude_notes", "project_ids", "options")


#: Content of the members that a task hands on together.
BATCH_BYTES = 4 << 20


def download(client, out: BinaryIO, *request) -> None:
    """Write the response to ``out``, piece by piece if the transport can."""
    if hasattr(client, "download"):
        client.download(out, *request)
    else:
        out.write(client.fetch(*request))


def expand_zip(export_id: int, archive: str, payload: BinaryIO):
    """(export_id, archive, member, member_pos, modified_at, content) per ZIP entry, in order."""
    with zipfile.ZipFile(payload) as zf:
        for pos, info in enumerate(zf.infolist()):
            if info.is_dir():
                continue
            stamp = dt.datetime(*info.date_time, tzinfo=dt.timezone.utc)
            yield export_id, archive, info.filename, pos, stamp, zf.read(info)


def member_batches(members: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Member rows in batches that are closed once their content reaches ``BATCH_BYTES``."""
    rows, held = [], 0
    for member in members:
        rows.append(member)
        held += len(member[-1])
        if held >= BATCH_BYTES:
            yield _member_batch(rows)
            rows, held = [], 0
    if rows:
        yield _member_batch(rows)


def _member_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), _MEMBER_ARROW)],
        schema=_MEMBER_ARROW)


def _request_of(row: dict) -> tuple[str, dict, dict | None]:
    if row.get("project_ids") is not None:
        return "POST", {}, {"project_ids": [str(i) for i in row["project_ids"]]}
    params = {"start_date": check_date(row.get("start_date"), "start_date"),
              "end_date": check_date(row.get("end_date"), "end_date"),
              "status": normalise_status(row.get("status")), "date_type": row.get("date_type"),
              "exclude_documents": str(bool(row.get("exclude_documents", True))).lower(),
              "exclude_notes": str(bool(row.get("exclude_notes", True))).lower()}
    if params["start_date"] is None or params["end_date"] is None:
        raise ValueError("an export by date window needs both start_date and end_date")
    extra = json.loads(row["options"]) if row.get("options") else {}
    params.update({k: v for k, v in extra.items() if v is not None})
    return "GET", params, None


def fetch_exports(requests: DataFrame, transport: str, transport_options: dict | None = None,
                  resource: str = "projects/export") -> DataFrame:
    """One service call per request row; each returned ZIP expanded into member rows.

    ``requests`` carries ``export_id`` plus either a date window with its
    filters or ``project_ids``. Requests are spread over tasks by hash so
    calls run in parallel; each task keeps one archive at a time in a temporary
    file, and hands its members on in batches of about ``BATCH_BYTES``.
    """
    present = [c for c in EXPORT_REQUEST_FIELDS if c in requests.columns]
    options = json.dumps(transport_options or {})

    def call(batches):
        client = load_transport(transport, options)
        for batch in batches:
            for row in batch.to_pylist():
                method, params, body = _request_of(row)
                with tempfile.TemporaryFile() as payload:
                    download(client, payload, method, resource, params, body)
                    yield from member_batches(expand_zip(
                        row["export_id"], f"export-{row['export_id']}.zip", payload))

    n = max(1, requests.sparkSession.sparkContext.defaultParallelism)
    return (requests.select(*present).repartition(n, "export_id")
            .mapInArrow(call, MEMBER_SCHEMA))


_MEMBER_ARROW = pa.schema([("export_id", pa.int64()), ("archive", pa.string()),
                           ("member", pa.string()), ("member_pos", pa.int32()),
                           ("modified_at", pa.timestamp("us", tz="UTC")),
                           ("content", pa.binary())])


def id_batch_requests(batches: DataFrame, first_export_id: int) -> DataFrame:
    """Export requests, one per id batch (``batch_no``, ``ids`` as text)."""
    return batches.select(
        (F.lit(first_export_id) + F.col("batch_no")).cast("bigint").alias("export_id"),
        F.transform("ids", lambda i: i.cast("bigint")).alias("project_ids"))
