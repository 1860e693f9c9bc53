"""Reading one JSON document of any size with many tasks.

A JSON document may be a single line of many gigabytes, which no line-wise reader can
share out. Here its bytes are cut into ranges of equal size. Whether a range begins
inside a string, and how deeply nested, depends on all that stands before it. So every
task first notes, for both cases, how its range would change that; a running total
over one row per range then tells each range its beginning; and in a second pass each
task hands out the parts that begin in its range, reading on until the last one ends.

Two layouts are read: an array of objects, whose parts are its elements, and an object
of objects (``{column: {row label: value}}``), whose parts are the inner entries.
A document that is cut off, or has another shape, raises.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questionnaire_spark.session import checkpoint_root
from questionnaire_spark.sinks.filesystem import file_system
from questionnaire_spark.sinks.versions import hadoop_path

#: Bytes that a task reads as its own range.
RANGE_BYTES = 16 << 20
#: Rows in an output batch.
BATCH_ROWS = 10_000

QUOTE, COMMA, BACKSLASH = b'",\\'
SPACE = b" \t\r\n"
#: How each structural character changes the depth.
STEPS = {ord("["): 1, ord("{"): 1, ord("]"): -1, ord("}"): -1, COMMA: 0, QUOTE: 0}
#: The brackets of each layout, from the outside in.
LAYOUTS = {"[": "[", "{": "{{"}
CLOSING = {"[": "]", "{": "}"}

SUMMARY = "k bigint, quotes bigint, outside bigint, inside bigint, first bigint, opening string"
PARTS = "k bigint, n int, at bigint, depth int, text string"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Document:
    """The files, in order, whose bytes make up the document."""

    files: tuple[tuple[str, int], ...]

    @property
    def size(self) -> int:
        return sum(size for _, size in self.files)

    def read(self, at: int, size: int) -> bytes:
        found, begin = [], 0
        for address, length in self.files:
            low, high = max(at, begin), min(at + size, begin + length)
            if low < high:
                system, path = file_system(address)
                with system.open_input_file(path) as file:
                    file.seek(low - begin)
                    found.append(file.read(high - low))
            begin += length
        return b"".join(found)

    def escapes(self, at: int) -> bool:
        """Whether the byte at ``at`` is escaped by what stands before it."""
        run, step = 0, 64
        while at > run:
            before = self.read(max(0, at - run - step), min(step, at - run))
            here = len(before) - len(before.rstrip(b"\\"))
            run += here
            if here < len(before):
                break
            step *= 8
        return run % 2 == 1


def find_document(spark: SparkSession, path: str) -> Document | None:
    """The document at ``path``: a file, or a folder's part files in name order; None if missing."""
    place, system = hadoop_path(spark, path)
    if not system.exists(place):
        return None
    found = sorted((s.getPath().getName(), s.getPath().toString(), s.getLen())
                   for s in system.listStatus(place) if s.isFile())
    return Document(tuple((address, size) for name, address, size in found
                          if not name.startswith(("_", "."))))


def marks(data: np.ndarray, escaped: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of brackets, commas and quotes, their characters, and whether an odd number of
    quotes stands before them."""
    slashes = np.flatnonzero(data == BACKSLASH)
    if escaped and len(slashes) and slashes[0] == 0:
        slashes = slashes[1:]
    last = np.flatnonzero(np.diff(slashes, append=-2) != 1)
    runs = np.diff(last, prepend=-1)
    hidden = slashes[last[runs % 2 == 1]] + 1
    table = np.zeros(256, bool)
    table[list(STEPS)] = True
    places = np.flatnonzero(table[data])
    quotes = data[places] == QUOTE
    real = ~(quotes & (np.isin(places, hidden) | ((places == 0) & escaped)))
    places, quotes = places[real], quotes[real]
    return places, data[places], (np.cumsum(quotes) - quotes) % 2 == 1


def _steps(characters: np.ndarray) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(STEPS)] = list(STEPS.values())
    return table[characters]


def _summaries(document: Document, size: int):
    def summarise(batches):
        for batch in batches:
            for k in batch.column("k").to_pylist():
                text = document.read(k * size, size)
                _, characters, odd = marks(np.frombuffer(text, np.uint8),
                                           document.escapes(k * size))
                steps, body = _steps(characters), text.lstrip(SPACE)
                yield pa.RecordBatch.from_pylist([{
                    "k": k, "quotes": int((characters == QUOTE).sum()),
                    "outside": int(steps[~odd].sum()), "inside": int(steps[odd].sum()),
                    "first": k * size + len(text) - len(body) if body else None,
                    "opening": chr(body[0]) if body else None}])
    return summarise


class Scanner:
    """Hands out the parts of one layout that begin in a range."""

    def __init__(self, document: Document, size: int, brackets: str, first: int):
        self.document, self.size, self.brackets, self.first = document, size, brackets, first

    def _cuts(self, at: int, inside: bool, depth: int
              ) -> tuple[bytes, list[tuple[int, str, int, int]], bool, int]:
        """The range's text, the cuts between its parts (place, character, depth before and
        after), and the state at its end."""
        text = self.document.read(at, self.size)
        places, characters, odd = marks(np.frombuffer(text, np.uint8), self.document.escapes(at))
        quotes = int((characters == QUOTE).sum())
        real = (odd == inside) & (characters != QUOTE)
        places, characters = places[real], characters[real]
        steps = _steps(characters)
        after = depth + np.cumsum(steps)
        cut = np.minimum(after, after - steps) + (steps != 0) <= len(self.brackets)
        found = list(zip(places[cut].tolist(), map(chr, characters[cut].tolist()),
                         (after - steps)[cut].tolist(), after[cut].tolist()))
        for place, character, before, then in found:
            self._check(at + place, character, before, then)
        return text, found, inside ^ (quotes % 2 == 1), int(after[-1]) if len(after) else depth

    def _check(self, place: int, character: str, before: int, then: int) -> None:
        opens = then > before
        wanted = self.brackets[max(before, then) - 1:max(before, then)]
        if (before < 0 or then < 0 or (before == 0 and place != self.first)
                or (then != before and character != (wanted if opens else CLOSING.get(wanted)))):
            raise ValueError(f"the JSON document is not as expected at byte {place}: {character}")

    def parts(self, k: int, inside: bool, depth: int) -> Iterator[tuple[int, int, str]]:
        """Place, depth and text of each part that begins in range ``k``; blank ones only where
        something is missing between two commas."""
        at = k * self.size
        text, cuts, inside, depth = self._cuts(at, inside, depth)
        if not cuts:
            return
        for (place, opener, _, level), (end, closer, *_) in zip(cuts, cuts[1:]):
            yield from self._part(at + place + 1, opener, level, text[place + 1:end], closer)
        place, opener, _, level = cuts[-1]
        rest, begin, closer = [text[place + 1:]], at + place + 1, ""
        while not closer and at + self.size < self.document.size:
            at += self.size
            text, cuts, inside, depth = self._cuts(at, inside, depth)
            end, closer = cuts[0][:2] if cuts else (len(text), "")
            rest.append(text[:end])
        yield from self._part(begin, opener, level, b"".join(rest), closer)

    def _part(self, place: int, opener: str, level: int, text: bytes, closer: str):
        empty = (opener in "[{" and closer in "]}") or opener in "]}"
        if text.strip(SPACE) or not empty:
            # an entry that should hold an object keeps the bracket that follows it
            yield place, level, text.decode() + (closer if closer in ("[", "{") else "")


def _parts(scanner: Scanner):
    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = scanner.parts(row["k"], row["inside"], row["depth"])
                numbered = ((n, *part) for n, part in enumerate(found))
                while part := list(islice(numbered, BATCH_ROWS)):
                    n, place, depth, text = zip(*part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["k"]] * len(part)), pa.array(n, pa.int32()),
                         pa.array(place, pa.int64()), pa.array(depth, pa.int32()),
                         pa.array(text, pa.string())], ["k", "n", "at", "depth", "text"])
    return scan


def document_parts(spark: SparkSession, document: Document, range_bytes: int = RANGE_BYTES
                   ) -> tuple[str, DataFrame]:
    """The document's outer bracket and its parts (range k, number n in it, place, depth, text).

    Parts at depth 1 of an array are its elements; of an object, the names of its
    members with the bracket that follows; at depth 2 they are the inner entries.
    """
    count = -(-document.size // range_bytes)
    ranges = spark.range(0, count, 1, max(count, 1)).withColumnRenamed("id", "k")
    checkpoint_root(spark)
    noted = ranges.mapInArrow(_summaries(document, range_bytes), SUMMARY).checkpoint()
    # one row per range, so that a single ordered pass is small
    before = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    odd = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1
    states = noted.select("k", "quotes", odd.alias("inside"),
                          F.when(odd, F.col("inside")).otherwise(F.col("outside")).alias("step"))
    states = states.withColumn("depth", F.coalesce(F.sum("step").over(before), F.lit(0)))
    opening = noted.where("first is not null").orderBy("first").first()
    end = states.orderBy(F.desc("k")).first()
    brackets = LAYOUTS.get(opening.opening) if opening else None
    if brackets is None or end.depth + end.step or (end.inside + end.quotes) % 2:
        raise ValueError("the JSON document is cut off, or neither an array nor an object")
    scanner = Scanner(document, range_bytes, brackets, opening.first)
    return opening.opening, (states.select("k", "inside", "depth").repartition(count)
                             .mapInArrow(_parts(scanner), PARTS))


def _parsed(text, schema: str):
    """Text parsed to ``schema``; fails the job where it is not JSON of that shape."""
    whole = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"struct<v:{schema}>", STRICT)
    return F.coalesce(whole["v"], F.raise_error(F.concat(
        F.lit("not a JSON object: "), F.substring(text, 1, 100))).cast(schema))


def array_elements(parts: DataFrame, schema: StructType) -> DataFrame:
    """The elements of an array of objects: k, n, at, and ``record`` of ``schema``."""
    return parts.select("k", "n", "at", _parsed(F.col("text"), schema.simpleString())
                        .alias("record"))


def column_rows(parts: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of an object of columns, all values as text: ``at`` and the given columns.

    Entries belong together by their row label. Columns that are not asked for are
    left out, and those that the document lacks are null.
    """
    names = F.when(F.col("text").endswith("{"), F.json_object_keys(
        F.concat(F.lit("{"), "text", F.lit("}}")))[0])
    headers = (parts.where("depth = 1")
               .select("at", F.coalesce(names, F.raise_error(F.lit("a column is not an object"))
                                        .cast("string")).alias("name"))
               # one row per column of the document
               .withColumn("until", F.lead("at").over(Window.orderBy("at"))))
    wanted = headers.where(F.col("name").isin(columns)).collect()
    column = F.lit(None).cast("string")
    for header in wanted:
        within = F.col("at") > header.at
        if header.until is not None:
            within &= F.col("at") < header.until
        column = F.when(within, F.lit(header.name)).otherwise(column)
    entries = parts.where("depth = 2").select("at", column.alias("column"), F.explode(_parsed(
        F.concat(F.lit("{"), "text", F.lit("}")), "map<string,string>")).alias("label", "value"))
    return (entries.where(F.col("column").isNotNull()).groupBy("label")
            .agg(F.min("at").alias("at"), *[F.max(F.when(F.col("column") == c, F.col("value")))
                                            .alias(c) for c in columns]).drop("label"))
