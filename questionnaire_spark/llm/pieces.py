"""Tokenizing columns of texts by encoding each distinct piece of a batch once.

Byte-level and word-end BPE never merge across the start of a white-space
character that stands between two others, nor from a Latin letter or digit to a
punctuation mark other than the apostrophe. So a text may be cut before each
single blank, line feed or such mark and its pieces encoded apart. Most repeat,
which leaves the tokenizer a fraction of the text. Texts in which white space
characters touch, or that hold a NUL, are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = r"\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: Texts that hold a match are not cut (RE2 syntax).
TOUCHING = rf"[{WHITE}][{WHITE}]|\x{{00}}"
#: A Latin letter or digit and the mark before which a text is cut. The bar is left out, since
#: special tokens hold it, and so is U+0130, whose lower case ends in a combining mark.
MARK = r"([0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}])([!-&(-/:-@\[-`{}~])"

#: Bytes of text encoded at a time.
SLICE_BYTES = 2 << 20
#: Pieces handed to the tokenizer at a time; what it returns is far larger than their ids.
ENCODED_PIECES = 2000

#: Gives the number of ids of each piece, and the ids of all pieces end to end.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

#: Size of the pieces and ids that a worker remembers; looking them up takes twice as much again.
REMEMBERED_BYTES = 24 << 20


class Remembered:
    """An encoder of lists of texts with a memory of the short pieces it has encoded.

    When the memory exceeds ``limit`` bytes, the pieces that have not come up again since
    the last time are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]],
                 limit: int = REMEMBERED_BYTES, longest: int = 40):
        self.encode, self.limit, self.longest = encode, limit, longest
        self.texts = pa.array([], pa.large_string())
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.used = np.zeros(0, bool)

    def _encoded(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for k in range(0, len(pieces), ENCODED_PIECES):
            encoded = self.encode(pieces.slice(k, ENCODED_PIECES).to_pylist())
            lengths.append(np.fromiter(map(len, encoded), np.int64))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        return np.concatenate(lengths), np.concatenate(ids)

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        place = pc.fill_null(pc.index_in(pieces, value_set=self.texts), -1).to_numpy().astype(np.int64)
        new = place < 0
        self.used[place[~new]] = True
        texts = pieces.filter(pa.array(new))
        own_lengths, own_ids = self._encoded(texts)
        place[new] = len(self.texts) + np.arange(len(texts))
        lengths = np.concatenate([self.lengths, own_lengths])
        ids = np.concatenate([self.ids, own_ids])
        starts = np.cumsum(lengths) - lengths
        found = lengths[place], gather(ids, starts[place], lengths[place])

        keep = np.ones(len(self.texts), bool)
        if self.texts.nbytes + self.lengths.nbytes + self.ids.nbytes > self.limit:
            keep, self.used = self.used, np.zeros(len(self.texts), bool)
        short = pc.less_equal(pc.utf8_length(texts), self.longest).to_numpy(zero_copy_only=False)
        kept = np.concatenate([keep, short])
        self.used = np.concatenate([self.used, np.zeros(len(texts), bool)])[kept]
        self.texts = pa.concat_arrays([self.texts, texts]).filter(pa.array(kept))
        self.lengths, self.ids = lengths[kept], gather(ids, starts[kept], lengths[kept])
        return found


@cache
def file_encoder(path: str) -> Encode:
    """Encodes with a vocabulary file of the tokenizers library, adding no special tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return Remembered(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(
        texts, add_special_tokens=False)])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring offsets (0 for empty ranges)."""
    running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return running[offsets[1:]] - running[offsets[:-1]]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of about ``size`` bytes; nulls become empty texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def encode_slice(texts: pa.Array, encode: Encode) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, end to end, and the number of ids of each text."""
    whole = pc.match_substring_regex(texts, TOUCHING)
    marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
    marked = pc.replace_substring_regex(marked, MARK, "\\1\0\\2")
    parts = pc.split_pattern(pc.if_else(whole, "", marked), "\0")
    offsets = parts.offsets.to_numpy()
    coded = parts.flatten().dictionary_encode()
    uncut = texts.filter(whole)
    lengths, values = encode(pa.concat_arrays([coded.dictionary.cast(pa.large_string()), uncut]))
    starts = np.cumsum(lengths) - lengths

    which = coded.indices.to_numpy().astype(np.int64)
    # an uncut text stands in the place of the one empty piece that it was given
    which[offsets[:-1][whole.to_numpy(zero_copy_only=False)]] = (
        len(coded.dictionary) + np.arange(len(uncut)))
    return gather(values, starts[which], lengths[which]), sums(lengths[which], offsets)


def encode_texts(texts: pa.Array, encode: Encode) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`encode_slice` over bounded runs of the texts, in their order."""
    for part in slices(texts):
        yield encode_slice(part, encode)
