"""Token alignment against a plain version that compares all tokens of each document."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from questionnaire_spark.llm import token_alignment as alignment
from tests.llm.rows import SCHEMA, made_documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name)
         for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def token_ids(text):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(FILES[0])
    plain.encode_special_tokens = True
    return (plain.encode(f" {text}", add_special_tokens=False).ids,
            SentencePieceProcessor(model_file=FILES[1]).encode(text))


def plain_alignment(texts):
    vocabularies = alignment.byte_level(FILES[0]), alignment.sentence_pieces(FILES[1])
    figures, links = [], []
    for text in texts:
        sides = [(ids, [v.bytes[v.starts[i]:v.starts[i] + v.lengths[i]].tobytes() for i in ids])
                 for v, ids in zip(vocabularies, token_ids(text))] if text else []
        held = Counter()
        if not sides or any(b"".join(tokens) != f" {text}".encode() for _, tokens in sides):
            figures.append((0, 0, 0, ""))
        else:
            ends = [list(accumulate(map(len, tokens))) for _, tokens in sides]
            groups, before = [], (0, 0)
            for cut in sorted(set(ends[0]) & set(ends[1])):
                here = tuple(e.index(cut) + 1 for e in ends)
                groups.append([ids[a:b] for (ids, _), a, b in zip(sides, before, here)])
                before = here
            for a, b in groups:
                held.update((x, y) for x in a for y in b)
            named = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
            figures.append((len(ends[0]), len(ends[1]), len(groups),
                            hashlib.sha256(named.encode()).hexdigest()))
        links.append(held)
    counts, highest = Counter(pair for held in links for pair in held), defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [(*f[:3], held.total(), sum(n for p, n in held.items() if counts[p] == highest[p[0]]),
             sum(n * counts[p] for p, n in held.items()), f[3]) for f, held in zip(figures, links)]


def test_alignment_equals_plain_version(spark, monkeypatch):
    odd = ["▁ marked", "a▁b", "\n starts with a line", "ends with a blank ", " x", "漢字かな混じり文",
           "<s> <unk> </s> <0x0A>", "zz" * 3000, "ﬁ 　x y"]
    rows = [*made_documents(), *((1000 + k, t, "x", 1) for k, t in enumerate(odd)),
            (None, "repeated id", "x", 1), (1000, "repeated id", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = alignment.align_tokens(docs, *FILES).collect()
    want = zip((r[0] for r in rows), plain_alignment([r[1] for r in rows]))
    assert Counter(map(tuple, found)) == Counter((i, *w) for i, w in want)
    assert alignment.align_tokens(docs.limit(0), *FILES).count() == 0


def test_runs_longer_than_a_read_are_merged():
    sizes = [5000, 1, 3000]
    runs = [np.stack([np.arange(n) * 3, np.full(n, k + 1)], 1) for k, n in enumerate(sizes)]
    found = alignment.merge_runs([alignment.packed(r) for r in runs], width=10)
    counts = Counter()
    for run in runs:
        counts.update(dict(run.tolist()))
    best = defaultdict(int)
    for pair, n in counts.items():
        best[pair // 10] = max(best[pair // 10], n)
    assert [f.tolist() for f in found] == [
        [2 * counts[p] + (counts[p] == best[p // 10]) for p, _ in run.tolist()] for run in runs]
