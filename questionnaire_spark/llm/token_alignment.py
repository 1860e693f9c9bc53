"""Which tokens of two tokenizers cover the same text, and how common each such pair is.

Tokenizer A is byte-level BPE of the tokenizers library, B a sentencepiece model.
Wherever tokens of both end at the same byte, the text is cut; the tokens between two
cuts form a group, and each A token is linked with each B token of its group.

How many documents link a pair of ids is counted outside memory:

1. a task aligns its documents, notes how often each one holds each pair, and adds up
   in how many of its documents a pair occurs. These sums leave it as sorted runs, one
   for each radix of the A id, compressed with zstd;
2. the runs of a radix meet in one task. A heap merges them, so equal pairs arrive
   together and a pair's count is complete when the next one begins. All pairs of an A
   id follow each other, so its highest count is known as soon as the next id begins;
   then each run learns the counts of its own pairs;
3. what a task noted meets the counts of its pairs and gives each document's figures.

However many documents hold a pair, a task sends it once.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark.llm.byte_bpe import byte_characters
from questionnaire_spark.llm.pieces import ENCODED_PIECES, TOUCHING, WHITE, gather, slices, sums
from questionnaire_spark.llm.tables import stored

#: Bytes of text aligned at a time.
SLICE_BYTES = 4 << 20
#: Bytes that a merge reads of a run at a time.
READ_BYTES = 1 << 14
#: Texts are aligned whole if white space touches in them or stands at one of their ends.
UNCUT = rf"{TOUCHING}|^[{WHITE}]| $"

NOTES = "run bigint, part int, radix int, payload binary, counts binary"
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
           "n_best bigint, count_sum bigint, groups_sha256 string")
FIGURES = ("n_a", "n_b", "n_groups", "n_links")


class Vocabulary:
    """A tokenizer's encoding, and the bytes of its tokens end to end."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode = encode
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __len__(self) -> int:
        return len(self.lengths)

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each text."""
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k in range(0, len(texts), ENCODED_PIECES):
            found = self.encode(texts[k:k + ENCODED_PIECES])
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int64))
        return np.concatenate(ids), np.concatenate(counts)


@cache
def byte_level(path: str) -> Vocabulary:
    """A file of the tokenizers library; special tokens within texts are plain text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    back = {c: b for b, c in byte_characters().items()}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(back[c] for c in token if c in back)
    return Vocabulary(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(
        texts, add_special_tokens=False)], tokens)


@cache
def sentence_pieces(path: str) -> Vocabulary:
    """A sentencepiece model, which puts a blank before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.vocab_size())]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), tokens)


def total(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the sum of each one's amounts."""
    order = np.argsort(keys, kind="stable")
    keys, amounts = keys[order], amounts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(amounts, first) if len(first) else amounts[:0]


def offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def joined(texts: pa.Array, ends: np.ndarray, mark: str) -> pa.Array:
    """The texts between each two neighbouring offsets, joined by ``mark``."""
    lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), texts)
    return pc.binary_join(lists, pa.scalar(mark, texts.type))


class Alignment:
    """The groups of several texts, each aligned by itself.

    ``valid`` tells which texts both tokenizers give back byte by byte; the others have
    no tokens. Pairs of ids are written as one number, the A id times the size of B's
    vocabulary and the B id. ``pairs`` and ``times`` hold each text's distinct pairs and
    how many links each stands for, end to end; ``pair_counts`` how many a text has.
    """

    def __init__(self, texts: list[str], a: Vocabulary, b: Vocabulary):
        spaced = [f" {t}" for t in texts]
        coded = [t.encode() for t in spaced]
        sizes = np.array([len(t) for t in coded], np.int64)
        sides = [(a, *a.encode_all(spaced)), (b, *b.encode_all(texts))]
        self.valid = np.ones(len(texts), bool)
        for v, ids, counts in sides:
            self.valid &= sums(v.lengths[ids], offsets(counts)) == sizes
        whole = np.frombuffer(b"".join(t for t, ok in zip(coded, self.valid) if ok), np.uint8)
        for v, ids, counts in sides:
            ids = ids[np.repeat(self.valid, counts)]
            wrong = gather(v.bytes, v.starts[ids], v.lengths[ids]) != whole
            if wrong.any():
                bad = sums(wrong, offsets(sizes[self.valid])) > 0
                whole = whole[np.repeat(~bad, sizes[self.valid])]
                self.valid[np.flatnonzero(self.valid)[bad]] = False
        ids, counts, ends = zip(*(
            (ids[np.repeat(self.valid, counts)], counts * self.valid,
             np.cumsum(v.lengths[ids[np.repeat(self.valid, counts)]])) for v, ids, counts in sides))
        self.n_a, self.n_b = counts
        cuts = [np.isin(ends[0], ends[1], assume_unique=True),
                np.isin(ends[1], ends[0], assume_unique=True)]
        self.n_groups = sums(cuts[0], offsets(counts[0]))
        self.names = self._names(ids, cuts)
        self._link(ids, cuts, len(b))

    def _names(self, ids, cuts) -> pa.Array:
        """Each text's groups, written as A ids, a bar and B ids."""
        sides = [joined(pa.array(side).cast(pa.large_string()),
                        np.concatenate([[0], np.flatnonzero(cut) + 1]), ",")
                 for side, cut in zip(ids, cuts)]
        bar = pa.scalar("|", pa.large_string())
        return joined(pc.binary_join_element_wise(*sides, bar), offsets(self.n_groups), ";")

    def _link(self, ids, cuts, width: int) -> None:
        groups = int(self.n_groups.sum())
        (keys_a, times_a), (keys_b, times_b) = (
            total((np.cumsum(cut) - cut) << 32 | side, np.ones(len(side), np.int64))
            for side, cut in zip(ids, cuts))
        each_b = np.bincount(keys_b >> 32, minlength=groups)
        partners = each_b[keys_a >> 32]
        mates = gather(np.arange(len(keys_b)), (np.cumsum(each_b) - each_b)[keys_a >> 32], partners)
        pairs = np.repeat(keys_a & 0xFFFFFFFF, partners) * width + (keys_b[mates] & 0xFFFFFFFF)
        text = np.repeat(np.arange(len(self.valid)), self.n_groups)[np.repeat(keys_a >> 32, partners)]
        keys, self.times = total(text << 32 | pairs, np.repeat(times_a, partners) * times_b[mates])
        self.pairs = keys & 0xFFFFFFFF
        self.pair_counts = np.bincount(keys >> 32, minlength=len(self.valid))
        self.n_links = sums(self.times, offsets(self.pair_counts))


def align_texts(texts: pa.Array, a: Vocabulary, b: Vocabulary) -> dict[str, pa.Array]:
    """The figures of each text, its distinct pairs, and how many links each stands for.

    Neither tokenizer joins a single blank with what stands before it. Texts are
    therefore cut before such blanks, and each distinct part is aligned only once.
    """
    uncut = pc.match_substring_regex(texts, UNCUT)
    words = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
    ends = words.offsets.to_numpy()
    coded = words.flatten().dictionary_encode()
    found = Alignment(coded.dictionary.to_pylist() + texts.filter(uncut).to_pylist(), a, b)
    part = coded.indices.to_numpy().astype(np.int64)
    part[ends[:-1][uncut.to_numpy(zero_copy_only=False)]] = np.arange(
        len(coded.dictionary), len(found.valid))
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    good = sums(~found.valid[part], ends) == 0
    good &= pc.binary_length(texts).to_numpy() > 0

    figures = {name: pa.array(sums(getattr(found, name)[part], ends) * good) for name in FIGURES}
    names = joined(found.names.take(pa.array(part)), ends, ";")
    figures["groups_sha256"] = pa.array(
        [hashlib.sha256(name.as_buffer()).hexdigest() if ok else ""
         for name, ok in zip(names, good)], pa.string())

    held, times = total((text << 32 | part)[good[text]], np.ones(int(good[text].sum()), np.int64))
    part, each = held & 0xFFFFFFFF, found.pair_counts[held & 0xFFFFFFFF]
    at = gather(np.arange(len(found.pairs)), offsets(found.pair_counts)[part], each)
    keys, times = total(np.repeat(held >> 32, each) << 32 | found.pairs[at],
                        np.repeat(times, each) * found.times[at])
    lists = offsets(np.bincount(keys >> 32, minlength=len(texts)))
    for name, values in (("pairs", keys & 0xFFFFFFFF), ("times", times)):
        figures[name] = pa.ListArray.from_arrays(pa.array(lists, pa.int32()),
                                                 pa.array(values.astype(np.uint32)))
    return figures


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes())


def unpacked(data: bytes, kind=np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _note(run: int, part: int, radix: int, payload: bytes, counts: bytes | None = None):
    return pa.RecordBatch.from_arrays(
        [pa.array([run]), pa.array([part], pa.int32()), pa.array([radix], pa.int32()),
         pa.array([payload], pa.binary()), pa.array([counts], pa.binary())],
        ["run", "part", "radix", "payload", "counts"])


def _aligner(path_a: str, path_b: str, radixes: int):
    def align(batches):
        a, b = byte_level(path_a), sentence_pieces(path_b)
        run, part = TaskContext.get().partitionId(), 0
        pairs = amounts = np.zeros(0, np.int64)
        for batch in batches:
            row = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                figures = align_texts(texts, a, b)
                notes = pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(row, len(texts))} | figures)
                row += len(texts)
                part += 1
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, notes.schema,
                                       options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(notes)
                yield _note(run, part, -1, sink.getvalue().to_pybytes())
                found = figures["pairs"].flatten().to_numpy().astype(np.int64)
                pairs, amounts = total(np.concatenate([pairs, found]),
                                       np.concatenate([amounts, np.ones(len(found), np.int64)]))
        radix = pairs // len(b) % radixes
        for k in np.unique(radix):
            own = radix == k
            yield _note(run, 0, int(k), packed(np.stack([pairs[own], amounts[own]], 1)))
    return align


def run_entries(payload: bytes, run: int) -> Iterator[tuple[int, int, int]]:
    """The entries (pair, run, documents) of a sorted run, unpacked as they are read."""
    with zstandard.ZstdDecompressor().stream_reader(payload) as reader:
        while data := reader.read(READ_BYTES):
            while len(data) % 16:
                data += reader.read(16 - len(data) % 16)
            for pair, documents in np.frombuffer(data, np.int64).reshape(-1, 2).tolist():
                yield pair, run, documents


def merge_runs(payloads: list[bytes], width: int) -> list[np.ndarray]:
    """For each run, twice the count of each of its pairs, plus 1 if its A id has none higher."""
    counts = [[] for _ in payloads]
    merged = heapq.merge(*(run_entries(p, k) for k, p in enumerate(payloads)))
    for _, same_side in groupby(merged, lambda entry: entry[0] // width):
        waiting = []
        for _, same_pair in groupby(same_side, itemgetter(0)):
            entries = list(same_pair)
            waiting.append((sum(e[2] for e in entries), [e[1] for e in entries]))
        highest = max(waiting)[0]
        for count, runs in waiting:
            for run in runs:
                counts[run].append(2 * count + (count == highest))
    return [np.array(c, np.int64) for c in counts]


def _counter(width: int):
    def count(table: pa.Table) -> pa.Table:
        found = merge_runs(table.column("payload").to_pylist(), width)
        return table.set_column(4, "counts", pa.array(map(packed, found), pa.binary()))
    return count


def _figures(batches):
    rows = chain.from_iterable(batch.slice(k, 1).to_pylist() for batch in batches
                               for k in range(batch.num_rows))
    for _, notes in groupby(rows, itemgetter("run")):
        runs, pairs, counts = [], None, None
        for note in notes:
            if note["part"] == 0:
                runs.append((unpacked(note["payload"])[::2], unpacked(note["counts"])))
                continue
            if pairs is None:
                pairs, counts = (np.concatenate(side) for side in zip(
                    *runs, (np.zeros(0, np.int64),) * 2))
                order = np.argsort(pairs)
                pairs, counts = pairs[order], counts[order]
            for batch in pa.ipc.open_stream(note["payload"]):
                column, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
                own = counts[np.searchsorted(pairs, column.flatten().to_numpy())]
                ends = offsets(column.value_lengths().to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(batch.column, FIGURES),
                     pa.array(sums(times * (own & 1), ends)), pa.array(sums(times * (own >> 1), ends)),
                     batch.column("groups_sha256")],
                    ["doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256"])


def align_tokens(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per row of ``documents``, with the figures of its links between two tokenizers.

    ``path_a`` is a byte-level vocabulary of the tokenizers library and reads each text
    after a blank; ``path_b`` is a sentencepiece model, which adds that blank itself.
    n_a, n_b: tokens of each. n_groups, n_links: groups and links between their tokens.
    count_sum: over all links, how many rows link the same two ids. n_best: links whose
    pair no other pair of the same A id exceeds in this. groups_sha256: the digest of
    the groups, A ids and B ids joined by commas with a bar between, groups by semicolons.

    A text that is null or empty, or that either tokenizer does not give back byte by
    byte, has no tokens: its figures are 0 and its digest is empty. Rows that repeat a
    doc_id, or have none, are documents of their own. Other columns are ignored. The ids
    are dealt to as many radixes as the session has shuffle partitions.
    """
    spark = documents.sparkSession
    radixes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = len(sentence_pieces(path_b))
    notes = stored(documents.select(F.col("doc_id").cast("bigint"), "text")
                   .mapInArrow(_aligner(path_a, path_b, radixes), NOTES)
                   .withColumn("kind", F.when(F.col("part") == 0, "runs").otherwise("documents")),
                   "alignment", "kind")
    counted = (notes.where("kind = 'runs'").drop("kind").groupBy("radix")
               .applyInArrow(_counter(width), NOTES))
    return (notes.where("kind = 'documents'").drop("kind").unionByName(counted)
            .repartition("run").sortWithinPartitions("run", "part")
            .mapInArrow(_figures, ALIGNED))
