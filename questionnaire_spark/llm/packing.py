"""Packing documents' tokens into training sequences of a fixed length."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark.llm.pieces import encode_texts, file_encoder
from questionnaire_spark.llm.tables import frugal

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")
PACKED = PIECES + ", sequence_id bigint, offset bigint"

#: Documents packed together. More leave less padding; a task holds a few numbers of each.
GROUP_DOCUMENTS = 4000


def _cutter(path: str, end_id: int, length: int):
    """Encodes documents and cuts each into full sequences and a rest."""
    def cut(batches):
        for batch in batches:
            doc_ids, row = batch.column("doc_id").to_pylist(), 0
            for ids, counts in encode_texts(batch.column("text"), file_encoder(path)):
                rows, at = [], 0
                for n in counts.tolist():
                    own = np.append(ids[at:at + n], np.uint32(end_id)).astype("<u4")
                    rows += [(doc_ids[row], k, min(length, n + 1 - k),
                              zlib.crc32(own[k:k + length].tobytes()), n + 1)
                             for k in range(0, n + 1, length)]
                    at, row = at + n, row + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


class BinTree:
    """Tournament tree over the free room of bins: each node holds the most room below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with room for it; gives the bin and its room before."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        place, before = node - self.leaves, room[node]
        room[node] = before - size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return place, before


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset within it of each item, largest items placed first, ties in their order."""
    tree = BinTree(len(sizes), capacity)
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for k in np.argsort(-sizes, kind="stable").tolist():
        bins[k], before = tree.put(int(sizes[k]))
        offsets[k] = capacity - before
    return bins, offsets


def _packer(capacity: int):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"),
                               ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), capacity)
        group = table.column("pack_group")[0].as_py()
        return (table.drop_columns(["pack_group"])
                .append_column("sequence_id", pa.array((group << 32) + bins))
                .append_column("offset", pa.array(offsets)))
    return pack


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 1,
                   length: int = 2048, seed: int = 17) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``length`` tokens.

    Each document's ids are followed by ``end_id``. What exceeds a sequence is
    cut off as full sequences; the rests are packed first-fit decreasing within
    random groups of about GROUP_DOCUMENTS documents, so no task sees more than
    a group. Null texts count as empty and give one piece with the end id.
    Repeated rows are packed each for itself. Other columns are ignored.
    """
    groups = max(1, round(documents.count() / GROUP_DOCUMENTS))
    pieces = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        frugal(_cutter(tokenizer_path, end_id, length)), PIECES)
    # by all columns, so that rows without a doc_id are spread as well
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit(seed)), F.lit(groups))
    return (pieces.withColumn("pack_group", group)
            .groupBy("pack_group").applyInArrow(_packer(length), PACKED))
