"""Removing long passages that occur more than once, exactly and byte by byte.

A string of LENGTH bytes that begins at two places makes both occurrences
repeats. Sorting the suffixes from every byte would bring such places together,
but most of them have no partner, and neighbours say the same of themselves. So
each start is tied to an anchor: the place with the smallest hash among the
WINDOW bytes from the start on. Equal strings have their anchors at equal
distances, and about one byte in WINDOW / 2 is an anchor.

1. Anchors meet by the hash of the bytes that all their starts have in common. Alone
   there, none of an anchor's starts repeats. If another anchor has the same
   surroundings throughout, all of them do.
2. The suffixes of the anchors left are sorted: each task sorts its own, front-codes
   the run (the length shared with the suffix before, and the rest) and hands it
   on, and loser trees merge the runs. They know how much of each suffix the last
   winner shares and compare only what lies behind.
3. The lengths shared by neighbours and the bytes before the anchors tell which
   single starts repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark.llm.ngram_join import _BACK, _BASE, _BYTES, mix, powers
from questionnaire_spark.llm.pieces import slices
from questionnaire_spark.llm.tables import stored, whole_text

LENGTH = 400
WINDOW = 200
#: Bytes hashed to choose an anchor.
GRAM = 32
#: Bytes from an anchor on that all strings tied to it contain.
COMMON = LENGTH - WINDOW + 1
#: Bytes of text hashed at a time; each takes some tens of bytes of memory.
SLICE_BYTES = 3 << 20
#: Bytes of text for each part in which anchors or suffixes meet.
PART_BYTES = 16 << 20

#: low and high are the first and last start tied to an anchor.
ANCHORS = "part int, doc_id bigint, low int, anchor int, high int, common bigint, whole bigint"
MET = ("part int, doc_id bigint, low int, anchor int, high int, repeated boolean, "
       "compare boolean")
RUNS = ("part int, run string, place int, doc_id bigint, low int, anchor int, high int, "
        "shared int, rest binary, before binary")
REPEATS = "doc_id bigint, first int, last int"
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(),
             "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def find_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, low, anchor, high, hash of the common bytes and of all, for each anchor.

    ``data`` holds texts end to end, cut at ``bounds``; places count from its start.
    """
    none = np.zeros(0, np.int64)
    starts = np.zeros(len(data) + 1, np.int8)  # becomes 1 where a string can begin
    long = np.flatnonzero(np.diff(bounds) >= LENGTH)
    starts[bounds[long]] = 1
    starts[bounds[long + 1] - LENGTH + 1] -= 1
    starts = np.flatnonzero(np.cumsum(starts[:-1], dtype=np.int8))
    if not len(starts):
        return (none,) * 6
    running = np.concatenate([np.zeros(1, np.uint64),
                              np.cumsum(_BYTES[data] * powers(_BASE, len(data)))])
    back = powers(_BACK, len(data) + 1)

    def hashed(a, b):
        return mix((running[b] - running[a]) * back[a])

    grams = mix((running[GRAM:] - running[:-GRAM]) * back[:len(running) - GRAM])
    keys = np.full(-(-(len(data) + WINDOW) // WINDOW) * WINDOW, ~np.uint64(0))
    keys[:len(grams)] = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams),
                                                                           dtype=np.uint64)
    # smallest key of each window, from the smallest before and after multiples of its length
    rows = keys.reshape(-1, WINDOW)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(behind[starts], ahead[starts + WINDOW - 1])
               & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    low, high = starts[first], starts[np.append(first[1:], len(starts)) - 1]
    anchors = anchors[first]
    whole = mix(hashed(low, high + LENGTH) + ((anchors - low) * 1000 + high - low).astype(np.uint64))
    return (np.searchsorted(bounds, low, "right") - 1, low, anchors, high,
            hashed(anchors, anchors + COMMON), whole)


def _anchor_rows(parts: int):
    def anchor(batches):
        for batch in batches:
            row = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                own = [t.encode() for t in texts.to_pylist()]
                bounds = np.cumsum([0, *map(len, own)])
                ids = batch.column("doc_id").slice(row, len(texts))
                row += len(texts)
                text, low, anchors, high, common, whole = find_anchors(
                    np.frombuffer(b"".join(own), np.uint8), bounds)
                at = bounds[text]
                yield pa.RecordBatch.from_arrays([
                    pa.array((common.astype(np.uint64) % np.uint64(parts)).astype(np.int32)),
                    ids.take(pa.array(text)),
                    *(pa.array((v - at).astype(np.int32)) for v in (low, anchors, high)),
                    *(pa.array(v.astype(np.uint64).view(np.int64)) for v in (common, whole))],
                    schema=_arrow(ANCHORS))
    return anchor


def _meet(table: pa.Table) -> pa.Table:
    """Anchors that share their common bytes with others, and what is left to find out."""
    table = table.sort_by([(c, "ascending") for c in ("common", "whole", "doc_id", "anchor")])
    common, whole = table.column("common").to_numpy(), table.column("whole").to_numpy()
    new_common = np.diff(common, prepend=common[:1] - 1) != 0
    new_whole = new_common | (np.diff(whole, prepend=whole[:1] - 1) != 0)
    group, kind = np.cumsum(new_common) - 1, np.cumsum(new_whole) - 1
    kinds = np.bincount(group, new_whole)[group]
    repeated = np.bincount(kind)[kind] > 1
    compare = new_whole & (kinds > 1)  # one of each kind
    return (table.drop_columns(["common", "whole"])
            .append_column("repeated", pa.array(repeated))
            .append_column("compare", pa.array(compare))
            .filter(pa.array(repeated | compare)))


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    while known < end and a[known:known + 32] == b[known:known + 32]:
        known += 32
    known = min(known, end)
    while known < end and a[known] == b[known]:
        known += 1
    return known


def _sorted_runs(batches):
    """The suffixes of a task, sorted and front-coded within each part."""
    held, run = {}, None
    for batch in batches:
        for row in batch.to_pylist():
            run = run or f"{row['doc_id']}"  # unique, as each document is in one task
            text = row["text"].encode()
            for part, low, anchor, high in {(a["part"], a["low"], a["anchor"], a["high"])
                                            for a in row["anchors"]}:
                held.setdefault(part, []).append(
                    (text[anchor:high + LENGTH], row["doc_id"], low, anchor, high,
                     text[low:anchor]))
    for part, suffixes in held.items():
        rows, last = [], b""
        for place, (suffix, doc_id, low, anchor, high, before) in enumerate(sorted(suffixes)):
            shared = shared_length(last, suffix)
            rows.append((part, run, place, doc_id, low, anchor, high, shared, suffix[shared:],
                         before))
            last = suffix
        schema = _arrow(RUNS)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                         schema=schema)


def read_run(shared: list[int], rests: list[bytes], first: int) -> Iterator[tuple[int, bytes, int]]:
    """The suffixes of a front-coded run: length shared with the one before, bytes, row number."""
    suffix = b""
    for row, (same, rest) in enumerate(zip(shared, rests), first):
        suffix = suffix[:same] + rest
        yield same, suffix, row


class LoserTree:
    """Merges sorted runs of strings without comparing again what is known to be equal.

    ``same[r]`` is how much of run r's next string the last winner shares. Of two
    strings, the one that shares more comes first; only if they share equally
    much are they compared, from there on.
    """

    def __init__(self, runs: list[Iterator[tuple[int, bytes, int]]]):
        self.runs, self.size = runs, 1 << max(0, len(runs) - 1).bit_length()
        heads = [next(r, None) for r in runs] + [None] * (self.size - len(runs))
        self.heads, self.same = heads, [0] * self.size
        self.losers = [0] * self.size
        winners = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            winners[node], self.losers[node] = self.play(winners[2 * node], winners[2 * node + 1])
        self.winner = winners[1]

    def play(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        x, y, same = self.heads[a], self.heads[b], self.same
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if same[a] != same[b]:
            return (a, b) if same[a] > same[b] else (b, a)
        length = shared_length(x[1], y[1], same[a])
        if x[1][length:length + 1] <= y[1][length:length + 1]:
            same[b] = length
            return a, b
        same[a] = length
        return b, a

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """Length shared with the string before, and row number, in sorted order."""
        while (head := self.heads[self.winner]) is not None:
            winner = self.winner
            yield self.same[winner], head[2]
            self.heads[winner] = following = next(self.runs[winner], None)
            self.same[winner] = following[0] if following else 0
            node = (self.size + winner) // 2
            while node:
                winner, self.losers[node] = self.play(winner, self.losers[node])
                node //= 2
            self.winner = winner


def _merge_part(table: pa.Table) -> pa.Table:
    """Starts that repeat, as (document, first, last), among the anchors of a part."""
    table = table.sort_by([("run", "ascending"), ("place", "ascending")]).combine_chunks()
    shared, rests = table.column("shared").to_pylist(), table.column("rest").to_pylist()
    begins = [k for k, place in enumerate(table.column("place").to_pylist()) if place == 0]
    runs = [read_run(shared[a:b], rests[a:b], a)
            for a, b in zip(begins, [*begins[1:], len(shared)])]
    same, order = map(np.array, zip(*LoserTree(runs)))
    table = table.take(pa.array(order))
    low, anchor, high = (table.column(c).to_numpy().astype(np.int64)
                         for c in ("low", "anchor", "high"))
    # bytes before each anchor, the nearest first
    before = np.zeros((WINDOW, len(low)), np.uint8)
    for k, text in enumerate(table.column("before").to_pylist()):
        before[:len(text), k] = np.frombuffer(text, np.uint8)[::-1]
    repeats = np.zeros((WINDOW + 1, len(low)), bool)  # by distance from start to anchor
    ahead = np.zeros(len(low), np.uint64)
    for distance in range(WINDOW):
        if distance:
            ahead = ahead * _BASE + _BYTES[before[distance - 1]]
        own = np.flatnonzero((anchor - high <= distance) & (distance <= anchor - low))
        alike = np.cumsum(same < LENGTH - distance)[own].astype(np.uint64)
        _, which, often = np.unique(mix(ahead[own]) ^ mix(alike), return_inverse=True,
                                    return_counts=True)
        repeats[distance, own] = often[which] > 1
    # ends of runs of distances that repeat
    edges = np.diff(repeats.astype(np.int8), axis=0, prepend=0).T
    row, near = np.nonzero(edges == 1)
    _, far = np.nonzero(edges == -1)
    return pa.table([table.column("doc_id").take(pa.array(row)),
                     pa.array((anchor[row] - far + 1).astype(np.int32)),
                     pa.array((anchor[row] - near).astype(np.int32))], schema=_arrow(REPEATS))


def _remove(batches):
    """Texts without the bytes that strings from the given starts cover."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text, kept, removed, spans, at = row["text"].encode(), hashlib.sha256(), 0, 0, 0
            end = -1
            for first, last in sorted((r["first"], r["last"]) for r in row["repeats"] or ()):
                first, stop = min(first, len(text)), min(last + LENGTH, len(text))
                if first > end and first < stop:
                    kept.update(text[at:first])
                    spans += 1
                    at = end = first
                if stop > end >= 0:
                    removed += stop - end
                    at = end = stop
            kept.update(text[at:])
            rows.append((row["doc_id"], len(text), removed, spans, kept.hexdigest()))
        schema = _arrow(RESULT)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
            [pa.array([], f.type) for f in schema], schema=schema)


def find_repeats(docs: DataFrame, parts: int) -> DataFrame:
    """(doc_id, first, last): runs of starts whose strings begin elsewhere as well."""
    met = stored(docs.mapInArrow(_anchor_rows(parts), ANCHORS)
                 .groupBy("part").applyInArrow(_meet, MET), "anchors")
    left = (met.where("compare").groupBy("doc_id")
            .agg(F.collect_list(F.struct("part", "low", "anchor", "high")).alias("anchors")))
    runs = (docs.join(left.hint("shuffle_hash"), "doc_id")
            .mapInArrow(_sorted_runs, RUNS))
    merged = runs.groupBy("part").applyInArrow(_merge_part, REPEATS)
    return met.where("repeated").select(
        "doc_id", F.col("low").alias("first"), F.col("high").alias("last")).union(merged)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Removes each byte of a text's UTF-8 that lies in a string of LENGTH bytes
    which also begins anywhere else, the same text included. Null texts count as
    empty. doc_id tells documents apart: where rows repeat it, what repeats in
    one of them is removed from all, as far as they reach. Rows without a doc_id
    are compared with nothing. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    repeats = stored(find_repeats(docs.where("doc_id is not null"), size // PART_BYTES + 1),
                     "repeats")
    own = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("repeats"))
    return docs.join(own.hint("shuffle_hash"), "doc_id", "left").mapInArrow(_remove, RESULT)
