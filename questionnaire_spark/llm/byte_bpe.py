"""Byte-level BPE over rank files: token ids of documents, and the bytes behind ids.

A rank file lists tokens as bytes. The tokenizers library works on characters,
so every byte gets a printable character (:func:`byte_characters`) and the
merges follow from the ranks. Decoding goes the other way, through a table of
each id's bytes; a character whose bytes lie in several tokens comes out whole,
since bytes are joined before anything reads them as text.
"""

from __future__ import annotations

import base64
import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark.llm.pieces import Remembered, encode_texts, gather, sums

ENCODED = "doc_id bigint, ids array<int>, split_characters bigint"
DECODED = "doc_id bigint, ids array<int>, split_characters bigint, decoded binary"


def byte_characters() -> dict[int, str]:
    """A printable character for each byte: itself where printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token's bytes in base64, and its id."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """The rank file's tokenizer, as the tokenizers library reads it.

    Ranks order the merges: any two tokens whose joined bytes are a token may
    merge, the lowest joined rank first.
    """
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    shown = byte_characters()
    name = {token: "".join(map(shown.__getitem__, token)) for token in ranks}
    merges = [(name[token[:k]], name[token[k:]])
              for token in sorted(ranks, key=ranks.get)
              for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
    built = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges,
                                 ignore_merges=True))
    built.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    built.decoder = decoders.ByteLevel()
    return built.to_str()


@cache
def _encoding(text: str):
    """The encoding of a tokenizer given as JSON."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    return Remembered(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(
        texts, add_special_tokens=False)])


@cache
def _byte_table(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes end to end, and where each token starts and how long it is."""
    back = {c: b for b, c in byte_characters().items()}
    vocabulary = json.loads(text)["model"]["vocab"]
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(map(back.__getitem__, token))
    lengths = np.array([len(t) for t in table], np.int64)
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum(lengths) - lengths, lengths


def token_offsets(ids: np.ndarray, table: np.ndarray, starts: np.ndarray,
                  lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, the character (of all texts end to end) in which it begins, and whether
    it begins inside that character."""
    inside = (table & 0xC0) == 0x80  # continuation bytes of UTF-8
    split = inside[starts[ids]]
    begun = np.concatenate([[0], np.cumsum(~inside)])
    characters = begun[starts + lengths] - begun[starts]
    return np.cumsum(characters[ids]) - characters[ids] - split, split


def _encoder(text: str):
    def encode(batches):
        ids_of, (table, starts, lengths) = _encoding(text), _byte_table(text)
        for batch in batches:
            row = 0
            for ids, counts in encode_texts(batch.column("text"), ids_of):
                _, split = token_offsets(ids, table, starts, lengths)
                ends = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(counts)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(ids.astype(np.int32))),
                     pa.array(sums(split, ends), pa.int64())],
                    ["doc_id", "ids", "split_characters"])
                row += len(counts)
    return encode


def _decoder(text: str):
    def decode(batches):
        table, starts, lengths = _byte_table(text)
        for batch in batches:
            column = batch.column("ids")
            ids = column.flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            joined = gather(table, starts[ids], lengths[ids])
            cuts = np.concatenate([[0], np.cumsum(sums(lengths[ids], ends))])
            decoded = pa.Array.from_buffers(
                pa.large_binary(), len(column),
                [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(joined)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, decoded.cast(pa.binary())], [*batch.schema.names, "decoded"])
    return decode


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """One row per row of ``documents``: doc_id, ids, split_characters.

    ``tokenizer`` comes from :func:`tokenizer_json`. Null texts count as empty
    and have no ids. split_characters counts the tokens that begin inside a
    character. Other columns are ignored; repeated rows give repeated results.
    """
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _encoder(tokenizer), ENCODED)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded``, the bytes behind each row's ids, to what :func:`encode_documents` gave."""
    return encoded.mapInArrow(_decoder(tokenizer), DECODED)


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """:func:`encode_documents` and :func:`decode_documents` in one worker for each task."""
    encode, decode = _encoder(tokenizer), _decoder(tokenizer)
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: decode(encode(batches)), DECODED)
