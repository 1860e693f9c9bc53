"""Documents that share most of their word sequences: an exact Jaccard self-join.

A document's set holds its distinct runs of five words, hashed. Two documents
that are alike enough must share one of the first few members of their sets,
in any order common to all: their prefixes. Here rare members come first, so
members that only one document has use up most prefixes, and what many documents
share hardly ever brings two of them together.

1. Sets are cut by ranges of hashes, and each range counts in how many documents
   a member occurs. Only members of two documents or more return to theirs.
2. Documents with the same prefix and size form a group. Groups with a common
   prefix member are brought together in blocks of bounded size.
3. In a block, pairs of groups are filtered by prefix and size, and their members
   compared by their whole sets. A pair that is linked already is not compared.

Tables of numbers travel as packed arrays, a row for each range that a batch has members in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark.llm.components import connect
from questionnaire_spark.llm.pieces import gather, slices
from questionnaire_spark.llm.tables import frugal, stored

WORDS = 5
#: Linked from 75 in 100 on.
LIKE = 75
#: Documents of a block, about.
BLOCK = 2000
#: Bytes of text whose sets are cut together.
SLICE_BYTES = 3 << 20
#: Bytes of text hashed at a time; each takes some tens of bytes of memory.
HASHED_BYTES = 1 << 18
#: Bytes of text for each range of hashes.
RANGE_BYTES = 24 << 20
#: Members of a range counted at a time, about; each takes some tens of bytes of memory.
COUNTED = 1 << 18

PACKED = ("part int, doc_ids binary, sizes binary, counts binary, high binary, low binary, "
          "often binary")
SETS = ("doc_id bigint, n_shingles bigint, prefix int, members array<bigint>")
LINKS = "a bigint, b bigint"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)
_PLACES = np.random.default_rng(4).integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text (see :func:`link_documents`)."""
    texts = pc.ascii_lower(texts.cast(pa.large_string()))
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    bounds = np.concatenate([[0], ends])
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)  # a text begins or ends here
    edge[bounds] = True
    first = np.flatnonzero(word & (edge[:-1] | ~np.concatenate([[False], word[:-1]])))
    last = np.flatnonzero(word & (edge[1:] | ~np.concatenate([word[1:], [False]]))) + 1
    running = np.concatenate([np.zeros(1, np.uint64),
                              np.cumsum(_BYTES[data] * powers(_BASE, len(data)))])
    words = mix((running[last] - running[first]) * powers(_BACK, len(data))[first])
    del running
    own = np.searchsorted(first, bounds)  # a text's first word
    padded = np.concatenate([words, np.zeros(WORDS - 1, np.uint64)])
    runs = mix(sum(padded[k:k + len(words)] * p for k, p in enumerate(_PLACES)))
    sets = []
    for a, b in zip(own[:-1].tolist(), own[1:].tolist()):
        if 0 < b - a < WORDS:
            sets.append(mix((words[a:b] * _PLACES[:b - a]).sum(keepdims=True)))
        else:
            sets.append(np.unique(runs[a:max(a, b - WORDS + 1)]))
    return sets


def runs_of(keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(key, start, end) of each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    yield from zip(keys[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)])


def _packed(part, doc_ids, sizes, counts, members, often=None) -> dict:
    """A row of PACKED: 40-bit members of some documents, end to end, and how many each has."""
    return {"part": part, "doc_ids": doc_ids.astype("<i8").tobytes(),
            "sizes": sizes.astype("<i4").tobytes(), "counts": counts.astype("<i4").tobytes(),
            "high": (members >> np.uint64(8)).astype("<u4").tobytes(),
            "low": (members & np.uint64(255)).astype(np.uint8).tobytes(),
            "often": b"" if often is None else often.astype("<u2").tobytes()}


def _unpacked(table: pa.Table) -> list[np.ndarray]:
    pa.default_memory_pool().release_unused()  # what the group before needed
    kinds = {"doc_ids": "<i8", "sizes": "<i4", "counts": "<i4", "high": "<u4", "low": np.uint8,
             "often": "<u2"}
    ids, sizes, counts, high, low, often = (
        np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in kinds.items())
    members = high.astype(np.uint64)
    members <<= np.uint64(8)
    members |= low
    return [ids, sizes, counts, members, often]


_TYPES = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in (
    "doc_ids", "sizes", "counts", "high", "low", "often"))])


def _by_range(parts: int):
    """Cuts sets by ranges of hashes. A row without members carries every document's size."""
    def cut(batches):
        for batch in batches:
            row = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                sets = [s for part in slices(texts, HASHED_BYTES) for s in shingle_sets(part)]
                ids = batch.column("doc_id").slice(row, len(texts)).to_numpy()
                row += len(texts)
                sizes = np.array([len(s) for s in sets])
                members = np.concatenate(sets) >> np.uint64(24)
                where = (members * np.uint64(parts)) >> np.uint64(40)
                # small numbers are sorted much faster
                order = np.argsort(where.astype(np.min_scalar_type(parts)), kind="stable")
                members, owner = members[order], np.repeat(np.arange(len(ids)), sizes)[order]
                rows = [_packed(int(ids[0]) % parts, ids, sizes, 0 * sizes, members[:0])]
                for part, start, end in runs_of(where[order]):
                    own, counts = np.unique(owner[start:end], return_counts=True)
                    rows.append(_packed(part, ids[own], sizes[own], counts, members[start:end]))
                yield from pa.Table.from_pylist(rows, _TYPES).to_batches()
    return cut


def occurrences(members: np.ndarray) -> np.ndarray:
    """How often each member occurs among ``members``, 65535 at most."""
    often = np.empty(len(members), np.uint16)
    # equal members have equal remainders
    shares = len(members) // COUNTED + 1
    share = (members % np.uint64(shares)).astype(np.min_scalar_type(shares))
    for k in range(shares):
        at = np.flatnonzero(share == k)
        _, which, found = np.unique(members[at], return_inverse=True, return_counts=True)
        often[at] = np.minimum(found, 65535)[which]
    return often


def _count_members(parts: int):
    """Members of a range that several documents have, with their number, back by document."""
    def count(table: pa.Table) -> pa.Table:
        ids, sizes, counts, members, _ = _unpacked(table)
        often = occurrences(members)
        shared = often > 1
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), counts)[shared]
        kept = np.bincount(owner, minlength=len(ids))
        back = (mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        members, often, rows = members[shared], often[shared], []
        starts = np.cumsum(kept) - kept
        use = np.flatnonzero((kept > 0) | (counts == 0))
        use = use[np.argsort(back[use], kind="stable")]
        for part, start, end in runs_of(back[use]):
            own = use[start:end]
            rows.append(_packed(part, ids[own], sizes[own], kept[own],
                                gather(members, starts[own], kept[own]),
                                gather(often, starts[own], kept[own])))
        return pa.Table.from_pylist(rows, _TYPES)
    return count


def prefix_length(size: int) -> int:
    """Members of which two sets of this size or more must share one to be linked."""
    return size - -(-LIKE * size // 100) + 1


def _order_members(table: pa.Table) -> pa.Table:
    """Each document's shared members, rarest first, if they can suffice for a link."""
    ids, sizes, counts, members, often = _unpacked(table)
    owner = np.repeat(ids, counts)
    order = np.lexsort((members, often, owner))
    owner, members = owner[order], members[order]
    distinct, at = np.unique(ids, return_index=True)
    starts, ends = np.searchsorted(owner, distinct), np.searchsorted(owner, distinct, "right")
    rows = []
    for doc_id, size, a, b in zip(distinct.tolist(), sizes[at].tolist(), starts.tolist(),
                                  ends.tolist()):
        # members of no other document come first in every order
        prefix = prefix_length(size) - max(0, size - (b - a))
        alive = size > 0 and b > a and prefix > 0
        rows.append({"doc_id": doc_id, "n_shingles": size, "prefix": prefix if alive else None,
                     "members": members[a:b].astype(np.int64) if alive else None})
    return pa.Table.from_pylist(rows, pa.schema([
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("prefix", pa.int32()),
        ("members", pa.list_(pa.int64()))]))


def shared_members(documents: DataFrame, parts: int) -> DataFrame:
    """SETS of all documents; those that no other can be like have no members."""
    cut = documents.mapInArrow(frugal(_by_range(parts)), PACKED)
    counted = cut.groupBy("part").applyInArrow(_count_members(parts), PACKED)
    return counted.groupBy("part").applyInArrow(_order_members, SETS)


def starts_of(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def link_block(table: pa.Table) -> pa.Table:
    """Links that join the documents of a block into their components.

    Between two sides only pairs from both are looked at, as each side has a
    block of its own.
    """
    table = table.sort_by("doc_id")
    ids, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
    groups, sides = table.column("group_id").to_numpy(), table.column("side").to_numpy()
    lists = table.column("members").combine_chunks()
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    names, members = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    starts = starts_of(lengths)
    prefixes = np.minimum(table.column("prefix").to_numpy(), lengths)

    # one document stands for its group in the index of prefixes
    distinct, leader, group = np.unique(groups, return_index=True, return_inverse=True)
    order = np.argsort(group, kind="stable")
    held = np.bincount(group)
    first = np.cumsum(held) - held
    owner = np.repeat(np.arange(len(distinct)), prefixes[leader])
    tokens = gather(members, starts[leader], prefixes[leader])
    by_token = np.argsort(tokens, kind="stable")
    found = np.bincount(tokens, minlength=len(names))
    place = np.cumsum(found) - found
    owner_by_token = owner[by_token]

    component, links = np.arange(len(ids)), []
    marked = np.zeros(len(names), bool)
    for g in range(len(distinct)):
        own = members[starts[leader[g]]:starts[leader[g]] + prefixes[leader[g]]]
        near = np.unique(gather(owner_by_token, place[own], found[own]))
        size, other = sizes[leader[g]], sizes[leader[near]]
        near = near[(near >= g) & (100 * np.minimum(size, other) >= LIKE * np.maximum(size, other))]
        expanded = gather(order, first[near], held[near])
        for a in order[first[g]:first[g] + held[g]].tolist():
            others = expanded[component[expanded] != component[a]]
            if sides[a] >= 0:
                others = others[sides[others] != sides[a]]
            if not len(others):
                continue
            mine = members[starts[a]:starts[a] + lengths[a]]
            marked[mine] = True
            hits = marked[gather(members, starts[others], lengths[others])]
            marked[mine] = False
            common = np.add.reduceat(hits, starts_of(lengths[others]), dtype=np.int64)
            alike = 100 * common >= LIKE * (sizes[a] + sizes[others] - common)
            for b in others[alike].tolist():
                if component[a] != component[b]:
                    links.append((int(ids[a]), int(ids[b])))
                    component[component == component[b]] = component[a]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def find_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents which similarity connects; not every pair."""
    alive = sets.where("members is not null")
    # documents with equal sets are linked, and one of them is compared for all
    whole = F.when(F.size("members") == F.col("n_shingles"), F.lit(None)).otherwise(F.col("doc_id"))
    keyed = alive.select("doc_id", F.sha2(F.concat_ws(
        ",", whole, F.array_join(F.col("members").cast("array<string>"), ",")), 256).alias("same"))
    equal = stored(keyed.join(keyed.groupBy("same").agg(F.min("doc_id").alias("a")), "same")
                   .select("a", F.col("doc_id").alias("b")), "equal-sets")
    # documents are grouped and dealt out by their ids; their sets follow once, at the end
    prefix = F.slice("members", 1, F.least("prefix", F.size("members")))
    named = (alive.select("doc_id", F.xxhash64("n_shingles", prefix).alias("key"))
             .join(equal.where("a = b").select(F.col("a").alias("doc_id")), "doc_id"))
    leaders = named.groupBy("key").agg(F.min("doc_id").alias("group_id"))
    grouped = stored(named.join(leaders, "key").select("doc_id", "group_id"), "groups")

    # groups that share a prefix member, each tied to the first one that has it
    tokens = stored(grouped.where("doc_id = group_id")
                    .join(alive.select("doc_id", prefix.alias("shared_prefix")), "doc_id")
                    .select("group_id", F.explode("shared_prefix").alias("token")), "prefixes")
    tied = (tokens.join(tokens.groupBy("token").agg(F.min("group_id").alias("a")), "token")
            .select("a", F.col("group_id").alias("b")).distinct())
    near = connect(tied).withColumnRenamed("id", "group_id")
    placed = grouped.join(near, "group_id")
    numbers = placed.groupBy("component").agg(F.count(F.lit(1)).alias("documents"))
    blocks = numbers.where("documents > 1").agg(F.sum("documents")).first()[0] or 0
    # small components share blocks; a large one is cut, and its parts meet in pairs
    cuts = F.ceil(F.col("documents") / BLOCK).cast("int")
    cell = F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("partner")
    dealt = (placed.join(numbers.where("documents > 1").withColumn("cuts", cuts), "component")
             .withColumn("cell", cell)
             .select("*", partner)
             .select("doc_id", "group_id",
                     F.when(F.col("cell") == F.col("partner"), -1).otherwise(F.col("cell"))
                     .alias("side"),
                     F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("component"),
                                                       F.lit(blocks // BLOCK + 1)))
                     .otherwise(F.col("component")).alias("block"), "cuts",
                     F.least("cell", "partner").alias("low"),
                     F.greatest("cell", "partner").alias("high")))
    found = (alive.join(dealt, "doc_id").groupBy("block", F.col("cuts") > 1, "low", "high")
             .applyInArrow(link_block, LINKS))
    return equal.where("a < b").union(found)


def link_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A text's words are its runs of characters other than ASCII white space, with
    A-Z in lower case. Its set holds each run of WORDS words once; a shorter text
    has one member, all its words, and a text without words (or a null) has none
    and is linked with nothing. component_id is the smallest doc_id that links
    lead to. doc_id tells documents apart: rows that repeat it with the same text
    count once, and rows without it come out with nulls. Other columns are
    ignored.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = stored(shared_members(docs.where("doc_id is not null"), size // RANGE_BYTES + 1),
                  "shingles")
    components = connect(find_links(sets)).withColumnRenamed("id", "doc_id")
    nameless = docs.where("doc_id is null").select(
        "doc_id", F.lit(None).cast("bigint"), F.lit(None).cast("bigint"))
    return (sets.select("doc_id", "n_shingles").join(components, "doc_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id"))
            .union(nameless))
