"""Web archives in WARC/1.1: writing pages, and reading archives back record by record.

Each record is a gzip member of its own, so a reader can begin at any of them.
Pages whose payload another page also has are written as revisit records, which
name that page's record and carry no payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark.llm.tables import stored
from questionnaire_spark.session import new_run_dir
from questionnaire_spark.sinks.filesystem import file_system

MANIFEST = "archive string, records bigint"
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, "
           "payload_bytes bigint, payload_digest string, payload binary")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           revisit: bool, date: str) -> bytes:
    """A page as one compressed record."""
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block += b"" if revisit else payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The contents of a file's gzip members, one by one."""
    data = stream.read(READ_BYTES)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block, framed by the record's content length."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = int(headers["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's length differs from its content-length")
    return headers, rest[:length]


def _check(headers: dict[str, str], name: str, data: bytes) -> None:
    if headers.get(name, "").removeprefix("sha1:") != sha1_base32(data):
        raise ValueError(f"{name} does not match in {headers.get('warc-record-id')}")


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """Rows of RECORDS from one archive. A digest that does not match raises."""
    for data in members(stream):
        headers, block = parse_record(data)
        _check(headers, "warc-block-digest", block)
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = headers["warc-type"] == "revisit"
        if not revisit:
            _check(headers, "warc-payload-digest", payload)
        size = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
        yield (_page_of(headers["warc-record-id"]), headers["warc-target-uri"],
               headers["warc-type"], _page_of(headers.get("warc-refers-to")), size,
               headers["warc-payload-digest"].removeprefix("sha1:"), None if revisit else payload)


def _writer(root: str, date: str):
    def write(batches):
        batches = iter(batches)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        # each attempt writes a file of its own; only those of finished tasks are listed
        address, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        system, path = file_system(address)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(path, compression=None) as out:
            batch = first
            while batch is not None:
                for page in batch.to_pylist():
                    out.write(record(page["page_id"], page["url"], (page["html"] or "").encode(),
                                     page["refers_to"], page["revisit"], date))
                count += batch.num_rows
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"archive": [address], "records": [count]})
    return write


def _reader(batches, rows: int = 500):
    names = [part.split()[0] for part in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(),
             pa.binary()]

    def batch_of(held):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    for batch in batches:
        for address in batch.column("archive").to_pylist():
            system, path = file_system(address)
            held = []
            with system.open_input_stream(path, compression=None) as stream:
                for row in read_records(stream):
                    held.append(row)
                    if len(held) == rows:
                        yield batch_of(held)
                        held = []
            if held:
                yield batch_of(held)


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, payload, refers_to) of pages whose payload a page with a larger id also has."""
    keys = stored(pages.select("page_id", F.unhex(F.sha2("html", 256)).alias("payload"),
                               F.octet_length("html").alias("size")), "payloads")
    shared = (keys.where(F.col("size") >= least_bytes).groupBy("payload")
              .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
              .where("pages > 1").select("payload", "refers_to"))
    return (keys.join(shared, "payload").where("page_id < refers_to")
            .select("page_id", "payload", "refers_to").distinct())


def write_archives(pages: DataFrame, root: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record; lists the archives.

    Of equal payloads of at least ``least_bytes`` the page with the largest
    page_id is a response and the others revisit it. Null html counts as empty,
    and a page without an id is a response that nothing refers to. Rows that
    repeat the largest page_id are responses too. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                         F.coalesce("html", F.lit("")).alias("html"))
    revisits = stored(find_revisits(pages, least_bytes), "revisits")
    marked = (pages.withColumn("payload", F.unhex(F.sha2("html", 256)))
              .join(revisits, ["page_id", "payload"], "left")
              .select("page_id", "url", "html", "refers_to",
                      F.col("refers_to").isNotNull().alias("revisit")))
    return stored(marked.mapInArrow(_writer(root, date), MANIFEST), "archives")


def read_archives(manifest: DataFrame) -> DataFrame:
    """The records of the listed archives, each archive read front to back by one task."""
    return manifest.repartition(max(1, manifest.count())).mapInArrow(_reader, RECORDS)


def archive_folder(spark) -> str:
    return new_run_dir(spark, "warc")
