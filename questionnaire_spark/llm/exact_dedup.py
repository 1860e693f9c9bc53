"""Exact duplicates, found through a minimal perfect hash over digests seen before.

The index of earlier loads is a table with one row per bucket of digests. A
bucket's hash function gives every known digest its own slot, without gaps;
slots hold the full digest, the document that stays and the number of copies.
A digest that is not in the index also gets some slot, so a lookup compares all
32 bytes before it believes a match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark.llm.tables import stored, whole_text

INDEX = ("bucket bigint, level_sizes array<bigint>, level_bits binary, digests binary, "
         "keep_ids array<bigint>, copies array<bigint>")
GROUPS = "digest binary, keep_id bigint, copies bigint, known boolean"

#: Digests of one bucket of the index; a lookup task holds a bucket at a time.
BUCKET_DIGESTS = 50_000


def _words(digests: pa.Array) -> np.ndarray:
    """Digests as rows of four 64-bit words."""
    data = b"".join(digests.to_pylist())
    return np.frombuffer(data, "<u8").reshape(-1, 4)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = words[:, level % 4] ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_hash(words: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, level bits and slots of a minimal perfect hash over distinct digests.

    At each level the digests left are thrown at twice as many places; those
    alone at theirs set its bit and are done. A digest's slot is the number of
    bits set before its own.
    """
    sizes, levels, left = [], [], np.arange(len(words))
    where = np.empty(len(words), np.int64)
    before = 0
    while len(left):
        size = 2 * len(left) + 1
        places = _places(words[left], len(sizes), size)
        alone = np.bincount(places, minlength=size)[places] == 1
        bits = np.zeros(size, bool)
        bits[places[alone]] = True
        where[left[alone]] = before + places[alone]
        sizes.append(size)
        levels.append(bits)
        before += size
        left = left[~alone]
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return sizes, bits, (np.cumsum(bits) - 1)[where]


def find_slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each digest; -1 for some of those that the hash was not built over."""
    slots, left, before = np.full(len(words), -1), np.arange(len(words)), 0
    ranks = np.cumsum(bits) - 1
    for level, size in enumerate(sizes):
        places = before + _places(words[left], level, size)
        hit = bits[places]
        slots[left[hit]] = ranks[places[hit]]
        left, before = left[~hit], before + size
    return slots


def _index_bucket(table: pa.Table) -> pa.Table:
    words = _words(table.column("digest"))
    sizes, bits, slots = build_hash(words)
    order = np.argsort(slots)
    return pa.table({
        "bucket": table.column("bucket")[:1], "level_sizes": pa.array([sizes], pa.list_(pa.int64())),
        "level_bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
        "digests": pa.array([words[order].tobytes()], pa.binary()),
        "keep_ids": pa.array([table.column("keep_id").take(order).to_pylist()],
                             pa.list_(pa.int64())),
        "copies": pa.array([table.column("copies").take(order).to_pylist()],
                           pa.list_(pa.int64()))})


def _look_up(new: pa.Table, index: pa.Table) -> pa.Table:
    """Groups after the load: known digests with their new copies, then digests not known."""
    words = _words(new.column("digest"))
    keep, copies = new.column("keep_id").to_pylist(), new.column("copies").to_pylist()
    stored_words, stored_keep, stored_copies = np.empty((0, 4), "<u8"), [], []
    member = np.zeros(len(words), bool)
    if index.num_rows:
        entry = index.to_pylist()[0]
        stored_words = np.frombuffer(entry["digests"], "<u8").reshape(-1, 4)
        stored_keep, stored_copies = entry["keep_ids"], entry["copies"]
        bits = np.unpackbits(np.frombuffer(entry["level_bits"], np.uint8),
                             count=sum(entry["level_sizes"])).astype(bool)
        slots = find_slots(words, entry["level_sizes"], bits)
        member = (slots >= 0) & (stored_words[slots] == words).all(axis=1)
        for k in np.flatnonzero(member).tolist():
            slot = int(slots[k])
            stored_copies[slot] += copies[k]
            stored_keep[slot] = max((i for i in (stored_keep[slot], keep[k]) if i is not None),
                                    default=None)
    fresh = np.flatnonzero(~member)
    both = np.concatenate([stored_words, words[fresh]])
    return pa.table({
        "digest": pa.array([w.tobytes() for w in both], pa.binary()),
        "keep_id": pa.array(stored_keep + [keep[k] for k in fresh], pa.int64()),
        "copies": pa.array(stored_copies + [copies[k] for k in fresh], pa.int64()),
        "known": pa.array([True] * len(stored_words) + [False] * len(fresh), pa.bool_())})


def digest_groups(digests: DataFrame) -> DataFrame:
    """Per distinct digest, the largest doc_id and the number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                         F.count(F.lit(1)).alias("copies"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """The index over distinct digests (rows as :func:`digest_groups` gives them)."""
    return _bucketed(groups, buckets).groupBy("bucket").applyInArrow(_index_bucket, INDEX)


def merge_load(load: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """All groups after a load of (doc_id, digest) rows meets the index of earlier ones.

    Copies within the load are counted before the lookup, so a digest that a
    third of all rows share is looked up once.
    """
    new = _bucketed(digest_groups(load), buckets)
    return (new.groupBy("bucket").cogroup(index.groupBy("bucket"))
            .applyInArrow(_look_up, GROUPS))


def text_digests(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.unhex(F.sha2(whole_text(), 256)).alias("digest"))


def find_duplicates(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, digest, keep_id, group_size, kept.

    Of equal texts (null counts as empty) the row with the largest doc_id
    stays. The lower half of the doc_id range is taken as the earlier load,
    whose digests are indexed, and the rest as the load that is checked against
    it. Rows that share both doc_id and text are kept or dropped together, and
    a row without a doc_id stays only if no equal text has one. Other columns
    are ignored.
    """
    digests = stored(text_digests(documents), "digests")
    low, high, rows = digests.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    middle = ((low or 0) + (high or 0)) // 2
    buckets = rows // BUCKET_DIGESTS + 1
    earlier = F.coalesce(F.col("doc_id") <= middle, F.lit(True))
    index = build_index(digest_groups(digests.where(earlier)), buckets)
    groups = merge_load(digests.where(~earlier), index, buckets)
    shared = groups.where("copies > 1").select("digest", "keep_id", "copies")
    return (digests.join(shared, "digest", "left")
            .select("doc_id", "digest",
                    F.when(F.col("copies").isNull(), F.col("doc_id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
