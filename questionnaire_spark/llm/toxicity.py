"""Toxicity of documents by their nearest labelled examples.

Documents and examples are TF-IDF vectors over the word beginnings that tell
toxic examples from others; neighbours are exact by cosine. The examples lie in
an inverted index whose postings are cut into blocks with their largest weight,
so a search reads only blocks that could still hold a neighbour. Neighbours
vote by their closeness, and the votes of the examples themselves, each left
out of its own search, turn a vote into a probability.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questionnaire_spark.llm.pieces import gather
from questionnaire_spark.llm.tables import frugal, stored

#: Labelled documents that serve as examples, at most, for each of the two labels.
EXAMPLES = 2000
#: Terms told apart, at most.
TERMS = 1000
#: Neighbours that vote.
NEIGHBOURS = 10
#: Lengths of the word beginnings that serve as terms; a shorter word is its own.
BEGINNINGS = (4, 6)
#: Examples in a block of the index.
BLOCK = 64

VECTORS = "doc_id bigint, terms array<int>, counts array<int>"
SCORES = "doc_id bigint, score double, evidence array<bigint>"

_WORD = re.compile(r"[^\W_]+")


def terms_of(word: str) -> set[str]:
    return {part[:n] for part in _WORD.findall(word) for n in BEGINNINGS}


def _distinct_terms(batches):
    for batch in batches:
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
            terms = sorted(set().union(*map(terms_of, set((text or "").lower().split()))))
            yield pa.RecordBatch.from_pydict(
                {"toxic": pa.array([toxic] * len(terms), pa.int32()),
                 "term": pa.array(terms, pa.string())})


def _vectorizer(vocabulary: dict[str, int], memory: int = 500_000):
    def vectorize(batches):
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                counts: Counter[int] = Counter()
                for word, n in Counter((text or "").lower().split()).items():
                    own = known.get(word)
                    if own is None:
                        own = tuple(vocabulary[t] for t in terms_of(word) if t in vocabulary)
                        known[word] = own
                    for term in own:
                        counts[term] += n
                rows.append(counts)
                if len(known) > memory:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([list(c) for c in rows], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in rows], pa.list_(pa.int32()))],
                ["doc_id", "terms", "counts"])
    return vectorize


class ExampleIndex:
    """Examples' unit vectors as postings by term, in blocks with their largest weights."""

    def __init__(self, vectors: list[tuple[list[int], list[int]]], toxic: list[int],
                 doc_ids: list[int], idf: np.ndarray):
        self.idf, self.doc_ids = idf, np.array(doc_ids, np.int64)
        self.toxic = np.array(toxic, float)
        self.blocks = -(-len(vectors) // BLOCK)
        weighted = [self.weigh(*v) for v in vectors]
        terms = np.concatenate([np.zeros(0, np.int64), *[t for t, _ in weighted]])
        weights = np.concatenate([np.zeros(0), *[w for _, w in weighted]])
        examples = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in weighted])
        order = np.lexsort((examples, terms))
        self.examples, self.weights = examples[order], weights[order]
        cells = terms[order] * self.blocks + self.examples // BLOCK
        lengths = np.bincount(cells, minlength=len(idf) * self.blocks)
        largest = np.zeros(len(lengths))
        np.maximum.at(largest, cells, self.weights)
        shape = (len(idf), self.blocks)
        self.starts = (np.cumsum(lengths) - lengths).reshape(shape)
        self.lengths, self.largest = lengths.reshape(shape), largest.reshape(shape)
        self.votes = self.rates = np.zeros(1)

    def weigh(self, terms, counts) -> tuple[np.ndarray, np.ndarray]:
        terms = np.asarray(terms, np.int64)
        weights = (1 + np.log(np.asarray(counts, float))) * self.idf[terms]
        return terms, weights / (np.linalg.norm(weights) or 1)

    def nearest(self, terms, counts, k: int, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine above 0 (ties: the first), and the cosines."""
        found, near = np.zeros(0, np.int64), np.zeros(0)
        if not len(terms) or not self.blocks:
            return found, near
        terms, weights = self.weigh(terms, counts)
        bounds = weights @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        at, take = 0, 4
        while at < len(order) and bounds[order[at]] > 0:
            if len(near) == k and bounds[order[at]] < near[-1] - 1e-12:
                break
            blocks = order[at:at + take]
            lengths = self.lengths[terms][:, blocks].ravel()
            starts = self.starts[terms][:, blocks].ravel()
            hits = gather(self.examples, starts, lengths)
            products = gather(self.weights, starts, lengths) * np.repeat(
                np.repeat(weights, len(blocks)), lengths)
            cosines = np.bincount(hits, products)
            own = np.flatnonzero(cosines)
            own = own[own != but]
            found, near = np.concatenate([found, own]), np.concatenate([near, cosines[own]])
            best = np.lexsort((found, -near.round(12)))[:k]
            found, near = found[best], near[best]
            at, take = at + take, 2 * take
        return found, near

    def vote(self, terms, counts, but: int = -1) -> tuple[float, np.ndarray]:
        """Share of toxic neighbours by closeness (0 without neighbours), and the neighbours."""
        found, near = self.nearest(terms, counts, NEIGHBOURS, but)
        return (float(near @ self.toxic[found] / near.sum()) if len(found) else 0.0), found

    def calibrate(self, vectors, weights: np.ndarray) -> None:
        """Fit the rate of toxic examples that rises with the vote (pooled neighbours)."""
        votes = np.array([self.vote(*v, but=k)[0] for k, v in enumerate(vectors)])
        pools: list[list[float]] = []
        for vote in np.unique(votes):
            own = votes == vote
            pools.append([vote, weights[own] @ self.toxic[own], weights[own].sum(), vote])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                low, high = pools[-2], pools.pop()
                pools[-1] = [low[0], low[1] + high[1], low[2] + high[2], high[3]]
        if pools:
            self.votes = np.array([v for p in pools for v in (p[0], p[3])])
            self.rates = np.array([p[1] / p[2] for p in pools for _ in range(2)])

    def score(self, terms, counts) -> tuple[float, np.ndarray]:
        vote, found = self.vote(terms, counts)
        return float(np.interp(vote, self.votes, self.rates)), found


def _scorer(index: ExampleIndex):
    def score(batches):
        for batch in batches:
            scored = [index.score(*v) for v in zip(batch.column("terms").to_pylist(),
                                                   batch.column("counts").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s for s, _ in scored], pa.float64()),
                 pa.array([index.doc_ids[f] for _, f in scored], pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"])
    return score


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def choose_examples(labels: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Ids and labels of the examples, drawn by a hash of their ids, and all labels' numbers."""
    usable = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
              .select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int")).distinct())
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    drawn = [usable.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(EXAMPLES) for t in (0, 1)]
    return stored(drawn[0].union(drawn[1]), "examples"), counts


def choose_terms(texts: DataFrame) -> list[str]:
    """Terms whose share of toxic examples differs most from that of the others (chi-squared)."""
    numbers = texts.groupBy().agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).first()
    toxic, total = float(numbers["t"] or 0), float(numbers["n"])
    if not 0 < toxic < total:
        return []
    table = (texts.select("toxic", "text").mapInArrow(frugal(_distinct_terms), "toxic int, term string")
             .groupBy("term").agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("m"))
             .where("m >= 5"))
    expected = F.col("m") * (toxic / total)
    spread = expected * (1 - toxic / total) * (1 - F.col("m") / total) + 1e-9
    ranked = table.select("term", ((F.col("a") - expected) ** 2 / spread).alias("chi"))
    return [r["term"] for r in ranked.where("chi > 11").orderBy(F.desc("chi"), "term")
            .limit(TERMS).collect()]


def _frequencies(size: int):
    """Adds up, within a task, in how many of its documents each term occurs."""
    def count(batches):
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.int32()), pa.array(found[terms])], ["t", "n"])
    return count


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, held_out, score, predicted, evidence.

    Learns from ``labels`` (doc_id, toxic) outside the held-out fifth: at most
    EXAMPLES documents of each label, which bounds the index that every task
    gets. Document frequencies are those of all documents. score is the
    probability of the toxic label, predicted 1 from 0.5 on, and evidence lists
    the nearest examples. Null and empty texts have no neighbours and get the
    rate of examples without any. Without labels of both kinds every score
    is 0. Labels that contradict each other both count. Other columns are
    ignored.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), "text")
    examples, numbers = choose_examples(labels)
    chosen = F.broadcast(examples)  # at most twice EXAMPLES rows of two numbers
    terms = choose_terms(docs.join(chosen, "doc_id"))
    vectors = stored(docs.mapInArrow(frugal(_vectorizer({t: k for k, t in enumerate(terms)})),
                                     VECTORS), "term-counts")
    total = vectors.count()
    frequency = np.zeros(len(terms))
    for row in (vectors.select("terms").mapInArrow(_frequencies(len(terms)), "t int, n bigint")
                .groupBy("t").agg(F.sum("n").alias("n")).collect()):
        frequency[row["t"]] = row["n"]
    rows = sorted(vectors.join(chosen, "doc_id").select("doc_id", "toxic", "terms", "counts")
                  .collect(), key=lambda r: (r["doc_id"], r["toxic"]))
    own = [(r["terms"], r["counts"]) for r in rows]
    toxic = [r["toxic"] for r in rows]
    index = ExampleIndex(own, toxic, [r["doc_id"] for r in rows],
                         np.log((1 + total) / (1 + frequency)) + 1)
    # examples stand for all labels of their kind
    index.calibrate(own, np.array([numbers[t] / max(1, toxic.count(t)) for t in toxic]))
    return (vectors.mapInArrow(frugal(_scorer(index)), SCORES)
            .withColumn("held_out", held_out(F.col("doc_id")))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
            .select("doc_id", "held_out", "score", "predicted", "evidence"))
