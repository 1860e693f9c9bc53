"""Personal data in documents: patterns, and a character model that learns from them.

The patterns find e-mail addresses, IP addresses, card and phone numbers that
are written as expected. The model is trained on what they find in a sample of
documents and adds spans that look alike without fitting a pattern. It reads a
text in overlapping windows; each character takes its label from the window in
which it has the most context, and runs of labels become spans.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

from questionnaire_spark.llm.lstm_crf import Tagger, decode, emissions, train
from questionnaire_spark.llm.tables import frugal

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Documents from which the model learns, about.
TRAINING_DOCUMENTS = 4000
TRAINING_LENGTH = 96
WINDOW, OVERLAP = 512, 64
#: Characters labelled at a time.
BATCH_CHARACTERS = 2 << 20

_SHOWN = "\0\n .,:;@%+-_()/'\"#*abcdefghijklmnopqrstuvwxyz"
#: Class of each code point below 0x250: itself, any digit, any other; letters without case.
CLASSES = len(_SHOWN) + 3
_CLASS = np.array([_SHOWN.find(chr(c).lower()) if chr(c).lower() in _SHOWN
                   else len(_SHOWN) + (0 if chr(c) in "0123456789" else 1 + chr(c).isalpha())
                   for c in range(0x250)] + [len(_SHOWN) + 2], np.uint8)

SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("pattern", BooleanType())]))
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("pattern", pa.bool_())]))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what fits the patterns, in order; a match that fails is dropped."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255
                     for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                  if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def classes_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return _CLASS[np.minimum(codes, 0x250)]


def _training_rows(batches):
    """Stretches of text around each span and one at the start, as classes and labels."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                batch.column("text").to_pylist()):
            text = text or ""
            spans, classes = pattern_spans(text), classes_of(text)
            labels = np.zeros(len(text), np.uint8)
            for start, kind, end in spans:
                labels[start:end] = kind + 1
            shift = (doc_id or 0) % (TRAINING_LENGTH // 2)
            for at in {0, *(max(0, start - shift) for start, _, _ in spans)}:
                own = np.zeros((2, TRAINING_LENGTH), np.uint8)
                part = slice(at, at + TRAINING_LENGTH)
                own[:, :len(classes[part])] = classes[part], labels[part]
                rows.append((own[0].tobytes(), own[1].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*rows)]
                                         or [pa.array([], pa.binary())] * 2, ["x", "y"])


def train_tagger(documents: DataFrame) -> Tagger:
    """A model of what the patterns find in about TRAINING_DOCUMENTS documents, by hashed id."""
    share = max(1, documents.count() // TRAINING_DOCUMENTS)
    rows = sorted(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
                  .mapInArrow(frugal(_training_rows), "x binary, y binary").collect())
    x, y = (np.frombuffer(b"".join(r[k] for r in rows), np.uint8).reshape(-1, TRAINING_LENGTH)
            for k in (0, 1))
    # as many stretches with a span as without
    some = np.flatnonzero(y.any(axis=1))
    rest = np.flatnonzero(~y.any(axis=1))
    if len(some):
        rest = np.concatenate([rest, np.resize(some, len(rest))])
    return train(x[rest].T, y[rest].T, CLASSES, len(KINDS) + 1)


def label_texts(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """A label for each character of each text."""
    classes = [classes_of(t) for t in texts]
    windows = [(k, start, min(start + WINDOW, len(c))) for k, c in enumerate(classes)
               for start in range(0, max(1, len(c) - OVERLAP), WINDOW - OVERLAP) if len(c)]
    windows.sort(key=lambda w: w[1] - w[2])
    labels = [np.zeros(len(c), np.uint8) for c in classes]
    for at in range(0, len(windows), BATCH_CHARACTERS // WINDOW):
        own = windows[at:at + BATCH_CHARACTERS // WINDOW]
        lengths = np.array([end - start for _, start, end in own])
        x = np.zeros((len(own), lengths[0]), np.uint8)
        for row, (k, start, end) in zip(x, own):
            row[:end - start] = classes[k][start:end]
        found = decode(tagger, emissions(tagger, np.ascontiguousarray(x.T), lengths), lengths)
        for column in np.flatnonzero(found.any(axis=0)):
            k, start, end = own[column]
            first = OVERLAP // 2 if start else 0
            last = end - start - (OVERLAP // 2 if end < len(classes[k]) else 0)
            labels[k][start + first:start + last] = found[first:last, column]
    return labels


def plausible(kind: int, text: str) -> bool:
    """Whether what the model found holds what any writing of its kind has."""
    digits = sum(c.isdigit() for c in text)
    return ("@" in text, text.count(".") == 3 and digits > 3, digits > 12, digits > 7)[kind]


def added_spans(text: str, labels: np.ndarray, known: list[tuple[int, int, int]]) -> list[tuple]:
    """Runs of labels as (start, kind, end): plausible ones that touch no known span."""
    if not labels.any():
        return []
    cuts = np.flatnonzero(np.diff(labels)) + 1
    taken = np.zeros(len(labels), bool)
    for start, _, end in known:
        taken[start:end] = True
    return [(int(a), int(labels[a]) - 1, int(b))
            for a, b in zip([0, *cuts], [*cuts, len(labels)])
            if labels[a] and not taken[a:b].any() and plausible(int(labels[a]) - 1, text[a:b])]


def _finder(tagger: Tagger):
    def find(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = []
            for text, labels in zip(texts, label_texts(tagger, texts)):
                known = pattern_spans(text)
                added = added_spans(text, labels, known)
                spans = [(s, True) for s in known] + [(s, False) for s in added]
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "pattern": p}
                             for (a, k, b), p in sorted(spans)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, _SPAN)],
                                             [*batch.schema.names, "spans"])
    return find


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` with their spans; a column of that name is replaced.

    Spans are in code points, end exclusive, in order of start, then KINDS;
    ``pattern`` tells those of the patterns from those that the model adds,
    which never overlap them. Null texts stay null and have no spans. Only doc_id
    and text are looked at.
    """
    docs = documents.drop("spans")
    found = StructType([*docs.schema.fields, StructField("spans", SPANS)])
    tagger = train_tagger(docs.select("doc_id", "text"))
    return docs.mapInArrow(frugal(_finder(tagger)), found)


def masked_text(text, spans):
    """The text with each span replaced by its kind in angle brackets, as a column.

    Spans that overlap are masked as one, under the first one's kind.
    """
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def mask(state, span):
        between = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(span["start"] < state["at"], state["done"])
            .otherwise(F.concat(state["done"], between, F.lit("<"), span["kind"], F.lit(">")))
            .alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, mask, lambda s: F.concat(s["done"], F.substr(text, s["at"] + 1))))
