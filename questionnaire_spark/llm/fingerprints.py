"""Fingerprints of documents as multisets of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo 2**16. The sum does not depend on their
order, and a paragraph is put in or taken out by one addition or subtraction.
The first DENSE lanes are uniform hash values and tell equal multisets from
others. The last SKETCH lanes add 1 or -1 for each sentence of the paragraph, so
the angle between two documents' lanes there shows how much they have in common.
"""

from __future__ import annotations

import base64
import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questionnaire_spark.llm.tables import whole_text

DENSE, SKETCH = 128, 128

#: Documents of one range of ids; a task streams through a range in order.
RANGE_DOCUMENTS = 2000

RESULT = ("doc_id bigint, n_chars bigint, edited string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def fingerprint(text: str) -> np.ndarray:
    """The fingerprint of a text whose paragraphs are its lines."""
    paragraphs = text.split("\n")
    hashed = b"".join([hashlib.shake_128(p.encode()).digest(2 * DENSE) for p in paragraphs])
    dense = np.frombuffer(hashed, "<u2").reshape(-1, DENSE).sum(axis=0, dtype=np.uint64)
    codes = np.array([zlib.crc32(s.encode()) for p in paragraphs for s in p.split(". ")],
                     np.int64)
    signs = 1.0 - 2.0 * (codes >> 16 & 1)
    sketch = np.bincount(codes % SKETCH, signs, SKETCH).astype(np.int64)
    return np.concatenate([dense.astype("<u2"), sketch.astype("<u2")])


def insert(into: np.ndarray, paragraphs: np.ndarray) -> np.ndarray:
    """The fingerprint after paragraphs with the given fingerprint are added."""
    return into + paragraphs


def delete(out_of: np.ndarray, paragraphs: np.ndarray) -> np.ndarray:
    """The fingerprint after paragraphs with the given fingerprint are taken out."""
    return out_of - paragraphs


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """About the share of sentences that two documents have in common; 1 for equal ones."""
    if (a == b).all():
        return 1.0
    x, y = (v[DENSE:].astype("<i2").astype(float) for v in (a, b))
    size = math.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / size))) if size else 0.0


def shown(vector: np.ndarray) -> str:
    return base64.b64encode(vector.tobytes()).decode()


def _compared(batches):
    """Rows in order of (range, follows, doc_id); a range ends with the row that follows it."""
    kept = None  # the row before, its fingerprint
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            own = fingerprint(row["text"])
            if kept is not None:
                before, mark = kept
                text, half = before["text"], len(before["text"]) // 2
                edited = text[:len(text) - half] + row["text"][:half]
                changed = fingerprint(edited)
                out.append((before["doc_id"], len(text), edited, shown(mark), shown(changed),
                            likeness(mark, changed), likeness(mark, own)))
            kept = None if row["follows"] else (row, own)
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [
                    pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(),
                    pa.float64(), pa.float64()])],
                ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"])


def range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most ``value`` (0 for null), found in two steps."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) + 1
    runs = [bounds[k:k + step] for k in range(0, len(bounds), step)]

    def passed(numbers: Column) -> Column:
        return F.size(F.filter(numbers, lambda b: b <= value))

    run = F.greatest(passed(F.lit([r[0] for r in runs])) - 1, F.lit(0))
    return run * step + passed(F.get(F.array(*[F.lit(r) for r in runs]), run))


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its text with the last half replaced.

    The half is replaced by the beginning of the next document in order of
    doc_id, the first following the last. Null texts count as empty. Rows that
    share a doc_id follow each other in order of their texts, and rows without
    one come first. Other columns are ignored. Documents are dealt out by ranges
    of ids, and each range also gets the first document of the next.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    ranges = docs.count() // RANGE_DOCUMENTS + 1
    cuts = docs.select("doc_id").approxQuantile(
        "doc_id", [k / ranges for k in range(1, ranges)], 0.25 / ranges) if ranges > 1 else []
    own = range_of(F.col("doc_id"), sorted({int(c) for c in cuts}))
    # one row for each range, in order; the first id of the next one follows it
    first = sorted(docs.select(own.alias("range"), "doc_id").groupBy("range")
                   .agg(F.min(F.struct(F.col("doc_id"))).alias("d")).collect())
    follows = docs.sparkSession.createDataFrame(
        [(r["range"], first[(k + 1) % len(first)]["d"]["doc_id"]) for k, r in enumerate(first)],
        "after int, next_id bigint")
    dealt = (docs.join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("next_id")), "left")
             .select("doc_id", "text", own.alias("own"), "after")
             .select("doc_id", "text", F.inline(F.array_compact(F.array(
                 F.struct(F.col("own").alias("range"), F.lit(False).alias("follows")),
                 F.when(F.col("after").isNotNull(),
                        F.struct(F.col("after").alias("range"), F.lit(True).alias("follows"))))))))
    return (dealt.repartitionById(ranges, "range")
            .sortWithinPartitions("range", "follows", "doc_id", "text")
            .mapInArrow(_compared, RESULT))
