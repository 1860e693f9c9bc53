"""Each document job against a plain version over made-up rows, and over an empty table."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from questionnaire_spark.llm import (byte_bpe, exact_dedup, fingerprints, lstm_crf, ngram_join,
                                     packing, personal_data, pieces, suffix_dedup, token_counts,
                                     toxicity, warc)
from tests.llm.rows import SCHEMA, made_documents

DOCS = [(i, t or "") for i, t, *_ in made_documents()]
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return Counter(map(tuple, df.collect()))


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeats_are_removed_byte_by_byte(docs, empty):
    texts = [(i, t.encode()) for i, t in DOCS]
    found = Counter(b[k:k + 400] for _, b in texts for k in range(len(b) - 399))
    want = Counter()
    for i, b in texts:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 399):
            if found[b[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = bytes(x for x, y in zip(b, gone) if not y)
        want[i, len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
             sha(kept)] += 1
    assert rows(suffix_dedup.remove_repeats(docs)) == want
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_loser_tree_merges_front_coded_runs():
    runs, flat = [], []
    for words in (["a", "ab", "abc"], ["ab", "b"], [], ["", "abd"]):
        last, run = "", []
        for word in words:
            same = suffix_dedup.shared_length(last.encode(), word.encode())
            run.append((same, word.encode(), len(flat)))
            flat.append(word)
            last = word
        runs.append(iter(run))
    merged = list(suffix_dedup.LoserTree(runs))
    words = [flat[k] for _, k in merged]
    assert words == sorted(flat)
    assert [s for s, _ in merged] == [len(os.path.commonprefix(p)) for p in zip(["", *words], words)]


@pytest.mark.parametrize("block", [2000, 7])
def test_similar_documents_are_connected(docs, empty, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    sets = {}
    for i, text in DOCS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    assert len(set(component.values())) < len(DOCS) - 10
    assert rows(ngram_join.link_documents(docs)) == Counter(
        (i, len(s), component[i]) for i, s in sets.items())
    assert ngram_join.link_documents(empty).count() == 0


def test_sets_do_not_depend_on_the_number_of_hash_ranges(spark):
    texts = [" ".join(f"w{k % (9 + n)}" for k in range(40)) for n in range(4)] + ["one", "one", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def sets(parts):
        return {r.doc_id: (r.n_shingles, r.prefix, r.members)
                for r in ngram_join.shared_members(docs, parts).collect()}
    assert len(sets(1)) == len(texts)
    assert sets(70_000) == sets(1)


def test_sets_are_hashed_and_counted_in_shares(monkeypatch):
    numbers = np.random.default_rng(5).integers(0, 1 << 30, (300, 1000))
    batch = pa.RecordBatch.from_pydict(
        {"doc_id": list(range(300)), "text": [" ".join(map(str, row)) for row in numbers]})
    tracemalloc.start()
    try:
        list(ngram_join._by_range(1)([batch]))
        assert tracemalloc.get_traced_memory()[1] < 10 * batch.nbytes
    finally:
        tracemalloc.stop()

    monkeypatch.setattr(ngram_join, "COUNTED", 10)
    members = np.array([7, 3, 7, 12, 7, *range(100, 140), 3], np.uint64)
    found = Counter(members.tolist())
    assert ngram_join.occurrences(members).tolist() == [found[m] for m in members.tolist()]


def test_best_labels_equal_an_exhaustive_search():
    rng = np.random.default_rng(2)
    for _ in range(40):
        tagger = lstm_crf.Tagger(3, 3)
        tagger.moves = rng.normal(0, 2, (3, 3)).astype(np.float32)
        scores = rng.normal([[[0]], [[-2]], [[-2]]], 1, (3, 5, 12)).astype(np.float32)
        scores, lengths = scores.transpose(1, 0, 2), np.sort(rng.integers(1, 6, 12))[::-1]
        found = lstm_crf.decode(tagger, scores, lengths)
        for k, n in enumerate(lengths.tolist()):
            def total(path):
                return (sum(scores[t, y, k] for t, y in enumerate(path))
                        + sum(tagger.moves[a, b] for a, b in itertools.pairwise(path)))
            best = max(map(total, itertools.product(range(3), repeat=n)))
            assert total(found[:n, k].tolist()) == pytest.approx(best, abs=1e-4)


def test_fingerprints(docs, empty):
    got = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    for k, (i, text) in enumerate(DOCS):
        after, half = DOCS[(k + 1) % len(DOCS)][1], len(text) // 2
        assert got[i].edited == text[:len(text) - half] + after[:half]
    assert got[5].fingerprint == got[170].fingerprint and got[170].near_next == 1
    a, b = fingerprints.fingerprint("one\ntwo"), fingerprints.fingerprint("three")
    assert (fingerprints.insert(a, b) == fingerprints.fingerprint("three\ntwo\none")).all()
    assert (fingerprints.delete(fingerprints.insert(a, b), b) == a).all()
    assert fingerprints.compare_with_next(empty).count() == 0


def test_exact_duplicates(docs, empty):
    own = defaultdict(list)
    for i, text in DOCS:
        own[text].append(i)
    want = Counter((i, max(own[t]), len(own[t]), i == max(own[t])) for i, t in DOCS)
    got = exact_dedup.find_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept")
    assert rows(got) == want
    assert exact_dedup.find_duplicates(empty).count() == 0


def test_minimal_perfect_hash_has_no_gaps():
    words = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), np.uint64)
    sizes, bits, slots = exact_dedup.build_hash(words)
    assert sorted(slots) == list(range(5000))
    assert (exact_dedup.find_slots(words, sizes, bits) == slots).all()


def test_byte_bpe_equals_its_rank_file(docs, empty):
    import tiktoken

    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    built = byte_bpe.tokenizer_json(ranks)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, built), built)
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in decoded.collect()}
    assert got == {i: (plain.encode_ordinary(t), t.encode()) for i, t in DOCS}
    assert byte_bpe.encode_documents(empty, built).count() == 0


def test_token_counts_come_from_the_cache(docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path, cache = vocabulary("byte_bpe_50k.json"), f"{tmp_path}/cache"
    plain = Tokenizer.from_file(path)
    want = Counter((i, len(t.encode()), len(plain.encode(t, add_special_tokens=False).ids))
                   for i, t in DOCS)
    assert rows(token_counts.count_tokens(docs, cache, path)) == want
    held = token_counts.read_cache(docs.sparkSession, cache).count()
    assert held == len({t for _, t in DOCS})
    assert rows(token_counts.count_tokens(docs, cache, path)) == want
    assert token_counts.read_cache(docs.sparkSession, cache).count() == held
    assert token_counts.count_tokens(empty, f"{tmp_path}/none", path).count() == 0


def test_texts_encode_the_same_in_pieces():
    from tokenizers import Tokenizer

    parts = ["a", "B", "'s", "'", ".", ",", "<|endoftext|>", "<|startoftext|>", "|", "1", "é",
             "e\u0301", "\u0338", "<", ">", "-", " ", "\n", "don't", "中", "%%%", "\u0130", "²"]
    drawn = random.Random(3)
    texts = ["".join(drawn.choices(parts, k=drawn.randint(0, 12))) for _ in range(5000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain = Tokenizer.from_file(vocabulary(name)).encode_batch(texts, add_special_tokens=False)
        got = [own.tolist() for ids, counts in pieces.encode_texts(
            pa.array(texts), pieces.file_encoder(vocabulary(name)))
            for own in np.split(ids, np.cumsum(counts)[:-1])]
        assert got == [e.ids for e in plain]


def test_packed_pieces_hold_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    plain, want, bins = Tokenizer.from_file(path), Counter(), defaultdict(list)
    for i, text in DOCS:
        ids = np.array(plain.encode(text, add_special_tokens=False).ids + [1], "<u4")
        for k in range(0, len(ids), 256):
            own = ids[k:k + 256]
            want[i, k, len(own), zlib.crc32(own.tobytes()), len(ids)] += 1
    packed = packing.pack_documents(docs, path, length=256).collect()
    assert Counter(tuple(r)[:5] for r in packed) == want
    for r in packed:
        bins[r.sequence_id].append((r.offset, r.length))
    for own in bins.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(empty, path).count() == 0


def test_web_archives_round_trip(spark, tmp_path):
    pages = [(k, f"http://h/{k}", html, "x") for k, html in enumerate(
        ["<p>a", "<p>é", "<p>a", None, "", "<p>a", "z" * 200_000, "WARC/1.1\r\n\r\n"])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, payload string")
    own = defaultdict(list)
    for k, _, html, _ in pages:
        own[html or ""].append(k)
    manifest = warc.write_archives(df.repartition(2), f"{tmp_path}/w", "2025-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(manifest).collect()}
    for k, _, html, _ in pages:
        last, data = max(own[html or ""]), (html or "").encode()
        assert (got[k].record_type, got[k].refers_to) == (
            ("response", None) if k == last else ("revisit", last))
        assert got[k].payload_bytes == len(data)
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[k].payload == (data if k == last else None)
    none = warc.write_archives(df.limit(0), f"{tmp_path}/none", "2025-01-01T00:00:00Z")
    assert warc.read_archives(none).count() == 0


def test_toxicity_of_documents_not_learnt_from(spark, empty):
    texts = [(i, t + (" vileword" if i % 3 == 0 else ""), int(i % 3 == 0)) for i, t in DOCS
             if len(t) > 100]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(df, df.select("doc_id", "toxic")).collect()
    label = {i: y for i, _, y in texts}
    held = [r for r in scored if r.held_out]
    assert len(scored) == len(texts) and len(held) > 15
    assert np.mean([r.predicted == label[r.doc_id] for r in held]) > 0.9
    assert toxicity.score_toxicity(empty, df.select("doc_id", "toxic")).count() == 0
    assert {r.score for r in toxicity.score_toxicity(df, df.limit(0)).collect()} == {0.0}


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(2)
    vectors = [(t := rng.choice(40, 6, replace=False).tolist(), [1] * len(t)) for _ in range(500)]
    index = toxicity.ExampleIndex(vectors, [0] * 500, list(range(500)), np.ones(40) + rng.random(40))
    dense = np.zeros((500, 40))
    for k, v in enumerate(vectors):
        terms, weights = index.weigh(*v)
        dense[k, terms] = weights
    for k in range(50):
        _, near = index.nearest(*vectors[k], 10)
        assert np.allclose(near, np.sort(dense @ dense[k])[::-1][:10])


def test_personal_data(spark, empty):
    # made-up personal data
    samples = ["mail ab.c@mail.example.com now", "from 10.20.30.40 to", "card 4539 1488 0343 6467.",
               "call +1 (555) 555-0100 today", "300.1.1.1 and 1234567890123456", None]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(samples * 20)],
                               "doc_id long, text string, spans string")
    for r in personal_data.find_personal_data(df).collect():
        fitting = [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in r.spans if s.pattern]
        assert fitting == personal_data.pattern_spans(r.text or "")
        assert len(fitting) == (r.doc_id % 6 < 4)
    assert personal_data.find_personal_data(empty).count() == 0


def test_pieces_that_come_up_again_stay_remembered():
    asked = []

    def encode(texts):
        asked.extend(texts)
        return [[len(t)] * len(t) for t in texts]

    memory = pieces.Remembered(encode, limit=1, longest=3)
    for texts in (["a", "bb", "long"], ["a", "cc"], ["a", "bb", "", "long"], ["a"]):
        lengths, ids = memory(pa.array(texts, pa.large_string()))
        assert lengths.tolist() == [len(t) for t in texts]
        assert ids.tolist() == [len(t) for t in texts for _ in t]
    assert asked == ["a", "bb", "long", "cc", "bb", "", "long"]
