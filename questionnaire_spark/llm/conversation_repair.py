"""The cheapest edits that make conversations well-formed, proved by branch and bound.

A well-formed conversation may begin with a system turn; user and assistant then
take turns, the assistant last. It may also be empty. Each turn is kept, given the
other role, or deleted, and empty turns may be inserted:

====== ======= ====================================================================
letter cost    edit
====== ======= ====================================================================
K      0       keep the turn
R      2       give it the role user or assistant
D      3       delete it; blank and repeated turns must go
I      2       insert an empty turn of user or assistant
====== ======= ====================================================================

A turn that stops before its sentence ends costs 1 more unless it is deleted. Of
equally cheap repairs the one whose letters come first in ASCII order is taken.

A conversation is read in order, a few turns at a time. The search crosses each run
of turns from every role that may stand before it to every role that may end it.
As soon as all ways to go on agree on the edits so far, those are final and their
turns leave the memory, so a conversation may be far longer than a task's memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns that the search crosses at a time.
RUN = 12
#: Rows in an output batch.
BATCH_ROWS = 1000

ROLES = {"u": "user", "a": "assistant"}
#: Initials of the roles that may follow each role; "" stands for the beginning.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Roles after which a conversation may end.
ENDS = ("", "a")
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
#: Marks a turn that must be deleted; others are marked by their role's initial, in upper
#: case where the text is unfinished.
DOOMED = "-"

WHITE = r"\x20\x09-\x0D"
REPAIRED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                      ("text", pa.string()), ("edit", pa.string()), ("gaps", pa.int64()),
                      ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
                      ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
SUMMARY = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def next_role(last: str) -> str:
    """The role, of user and assistant, that may follow."""
    return FOLLOWING[last][-1]


def edits(mark: str, last: str) -> Iterator[tuple[int, str, str]]:
    """What may be done with a turn: cost, letter, and the last role afterwards."""
    yield DELETE, "D", last
    if mark != DOOMED:
        extra = UNFINISHED if mark.isupper() else 0
        yield REROLE + extra, "R", next_role(last)
        if mark.lower() in FOLLOWING[last]:
            yield KEEP + extra, "K", mark.lower()


@lru_cache(200_000)
def cheapest(marks: str, last: str, end: str, closing: bool = False) -> tuple[int, str] | None:
    """The least (cost, letters) that lead over ``marks`` from one last role to another.

    Depth first with an explicit stack. A prefix is given up when its cost and the
    least that the remaining turns must cost exceed the best repair known so far, or
    when the table of its node (turns done, last role) holds a better prefix. When the
    stack is empty, the best is proved. Turns are inserted before others, and at the
    end only if ``closing``. None when the role cannot be reached.
    """
    bounds = [0]
    for mark in reversed(marks):
        least = DELETE if mark == DOOMED else UNFINISHED if mark.isupper() else KEEP
        bounds.append(bounds[-1] + least)
    bounds.reverse()
    best = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, last)]
    while stack:
        cost, letters, done, role = stack.pop()
        if best is not None and (cost + bounds[done], letters) > best:
            continue
        known = reached.get((done, role))
        if known is not None and known <= (cost, letters):
            continue
        reached[done, role] = cost, letters
        if done == len(marks) and role == end:
            best = cost, letters
        if done < len(marks) or closing:
            stack.append((cost + INSERT, letters + "I", done, next_role(role)))
        if done < len(marks):
            stack.extend((cost + more, letters + letter, done + 1, after)
                         for more, letter, after in edits(marks[done], role))
    return best


def onward(fronts: dict[str, tuple[int, str]], marks: str, closing: bool = False
           ) -> dict[str, tuple[int, str]]:
    """The best repairs up to here, by last role, led over the next turns."""
    after = {}
    for end in ENDS if closing else FOLLOWING:
        ways = [(cost + way[0], letters + way[1]) for last, (cost, letters) in fronts.items()
                if (way := cheapest(marks, last, end, closing)) is not None]
        if ways:
            after[end] = min(ways)
    return after


class Repair:
    """Repairs one conversation, given its rows in order."""

    def __init__(self, conv_id):
        self.found = dict.fromkeys(SUMMARY[1:-1], 0) | {"conv_id": conv_id}
        self.letters: list[str] = []
        self.last = ""

    def _observe(self, row: dict, before: dict | None) -> None:
        if row["fault"]:
            self.found[row["fault"]] += 1
        if before is not None and (before["role"][:1] + row["role"][:1]) not in ("su", "ua", "au"):
            self.found["illegal"] += 1

    def _carry_out(self, letters: str, waiting: deque) -> Iterator[dict]:
        self.letters.append(letters)
        for letter in letters:
            row = {"role": "", "text": "", "turn": None} if letter == "I" else waiting.popleft()
            if letter == "D":
                continue
            role = row["role"] if letter == "K" else ROLES[next_role(self.last)]
            self.last = role[:1]
            yield {"conv_id": self.found["conv_id"], "turn": row["turn"], "role": role,
                   "text": row["text"], "edit": letter}

    def run(self, rows: Iterable[dict]) -> Iterator[dict]:
        """The repaired turns, and at last a row that sums the conversation up."""
        rows, waiting, fronts, before = iter(rows), deque(), {"": (0, "")}, None
        first = turn = None
        distinct = 0
        part = list(islice(rows, RUN))
        while part:
            following = list(islice(rows, RUN))
            for row in part:
                self._observe(row, before)
                before = row
                if row["turn"] is not None and row["turn"] != turn:
                    turn = row["turn"]
                    first = turn if first is None else first
                    distinct += 1
            waiting.extend(part)
            fronts = onward(fronts, "".join(row["mark"] for row in part), not following)
            agreed = commonprefix([letters for _, letters in fronts.values()])
            yield from self._carry_out(agreed, waiting)
            fronts = {end: (cost, letters[len(agreed):])
                      for end, (cost, letters) in fronts.items()}
            part = following
        cost, letters = min(fronts.values())
        yield from self._carry_out(letters, waiting)
        gaps = 0 if first is None else turn - first + 1 - distinct
        yield self.found | {"gaps": gaps, "cost": cost, "audit": "".join(self.letters)}


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(part, schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(part.to_pylist() for batch in batches
                               for part in pa.Table.from_batches([batch]).to_batches(BATCH_ROWS))


def _repair(batches):
    yield from _batches(chain.from_iterable(
        Repair(conv_id).run(rows) for conv_id, rows in groupby(_rows(batches),
                                                               itemgetter("conv_id"))), REPAIRED)


def marked_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its first fault (blank, duplicate, truncated or null) and its mark."""
    filled = turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", F.sha2(F.concat_ws(
        ":", F.length("role"), "role", "text"), 256)).orderBy("turn")
    last = F.regexp_extract("text", rf"(?s)([^{WHITE}])[{WHITE}]*$", 1)
    fault = (F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return filled.withColumn("fault", fault).withColumn(
        "mark", F.when(F.col("fault").isin("blank", "duplicate"), DOOMED)
        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of every conversation in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, turn, role, text, edit (the letter, K, R or I), and the summary
    gaps, blank, duplicate, truncated, illegal, cost, audit. A conversation's turns
    stand in order within one partition. They are followed by one row without an edit
    that holds its summary, which the other rows leave null: turn numbers missing
    between the first and the last; turns by their first fault; neighbours whose
    roles may not follow each other; the cost and letters of all edits.

    Turns are ordered by turn (null first), role and text. A null role or text counts
    as one blank, and a null conv_id is a conversation of its own. Rows that repeat a
    role and text are duplicates. Other columns are ignored.
    """
    return (marked_turns(turns).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair, ", ".join(
                f"{f.name} {'string' if f.type == pa.string() else 'bigint'}" for f in REPAIRED)))


def _summaries(batches):
    schema = pa.schema([REPAIRED.field(name) for name in SUMMARY]).append(
        pa.field("repaired_sha256", pa.string()))

    def rows():
        digest, first = hashlib.sha256(), True
        for row in _rows(batches):
            if row["edit"] is None:
                yield {name: row[name] for name in SUMMARY} | {
                    "repaired_sha256": digest.hexdigest()}
                digest, first = hashlib.sha256(), True
            else:
                digest.update(f"{'' if first else '\n'}{row['role']}:{row['text']}".encode())
                first = False
    yield from _batches(rows(), schema)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """The summary of each conversation that :func:`repair_conversations` gave.

    repaired_sha256 is the digest of its turns as ``role:text``, joined by line feeds.
    """
    return repaired.mapInArrow(_summaries, (
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
        "illegal bigint, cost bigint, audit string, repaired_sha256 string"))
