"""Allow and block rules for web addresses, found in a sorted array of digests.

A rule names a host and the beginning of a path. It fits that host and all its
subdomains. Lists of such rules run to millions of entries, so they are kept in
one file: the sorted 64-bit digests of all rules, and the rules' own text. Spark
hands the file to every executor, whose tasks map it into memory together. A task
builds from its addresses the rules that could fit, looks up their digests by
binary search, and compares the text of each one found, since two rules may share
a digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questionnaire_spark.session import new_run_dir
from questionnaire_spark.sinks.filesystem import file_system

JUDGED = "page_id bigint, host string, path string, rule string, verdict string"
VERDICTS = ("block", "allow")
#: A host and what follows it up to a query or fragment.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

Digest = Callable[[bytes], int]


class RuleFile:
    """The rules of one file, mapped into memory.

    Five numbers give the lengths of the parts that follow them: digests in
    ascending order, where each rule's text ends, the text itself, each rule's
    verdict, and the shapes (host and path lengths) that occur, longest first.
    """

    PARTS = (("digests", np.uint64), ("ends", np.int64), ("shapes", np.int64),
             ("allowed", np.uint8), ("text", np.uint8))

    def __init__(self, path: str, digest: Digest = xxhash.xxh64_intdigest):
        self.digest = digest
        sizes = np.fromfile(path, np.int64, len(self.PARTS))
        at = sizes.nbytes
        for (name, kind), size in zip(self.PARTS, sizes):
            part = (np.memmap(path, kind, "r", at, (int(size),)) if size else np.zeros(0, kind))
            setattr(self, name, part)
            at += part.nbytes

    @classmethod
    def content(cls, rules: Iterable[tuple[str, str, str]],
                digest: Digest = xxhash.xxh64_intdigest) -> bytes:
        """The file that holds ``rules``, each a verdict, a host and a path."""
        verdicts = {(host.lower(), path): verdict for verdict, host, path in rules}
        if not all(host for host, _ in verdicts):
            raise ValueError("a rule needs a host")
        known = sorted((digest(f"{host}{path}".encode()), f"{host}{path}".encode(),
                        VERDICTS.index(verdict)) for (host, path), verdict in verdicts.items())
        shapes = sorted({(len(host), len(path)) for host, path in verdicts},
                        key=lambda s: (sum(s), s), reverse=True)
        parts = {"digests": [d for d, _, _ in known],
                 "ends": np.cumsum([len(text) for _, text, _ in known]),
                 "shapes": np.ravel(shapes), "allowed": [a for _, _, a in known],
                 "text": np.frombuffer(b"".join(text for _, text, _ in known), np.uint8)}
        arrays = [np.asarray(parts[name], kind) for name, kind in cls.PARTS]
        return np.array([len(a) for a in arrays], np.int64).tobytes() + b"".join(
            a.tobytes() for a in arrays)

    def find(self, candidates: list[str]) -> np.ndarray:
        """The place of each candidate among the rules, -1 for those that are none."""
        coded = [c.encode() for c in candidates]
        digests = np.fromiter(map(self.digest, coded), np.uint64, len(coded))
        at = np.searchsorted(self.digests, digests)
        found = np.full(len(coded), -1)
        open_ = np.arange(len(coded))
        while len(open_):  # once more for each rule that shares its digest with the one before
            open_ = open_[at[open_] < len(self.digests)]
            open_ = open_[self.digests[at[open_]] == digests[open_]]
            same = np.fromiter((self.rule(at[k]) == coded[k] for k in open_), bool, len(open_))
            found[open_[same]] = at[open_[same]]
            open_ = open_[~same]
            at[open_] += 1
        return found

    def rule(self, k: int) -> bytes:
        return self.text[self.ends[k - 1] if k else 0:self.ends[k]].tobytes()

    def judge(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """For each address the place of the longest rule that fits, or -1."""
        best = np.full(len(hosts), -1)
        host_sizes, path_sizes = (pc.utf8_length(c).to_numpy() for c in (hosts, paths))
        for host_size, path_size in self.shapes.reshape(-1, 2).tolist():
            rows = np.flatnonzero((best < 0) & (host_sizes >= host_size)
                                  & (path_sizes >= path_size))
            ends = hosts.take(pa.array(rows))
            whole = host_sizes[rows] == host_size
            dotted = pc.equal(pc.utf8_slice_codeunits(ends, -host_size - 1, -host_size), ".")
            fits = whole | dotted.to_numpy(zero_copy_only=False)
            rows, ends = rows[fits], ends.filter(pa.array(fits))
            starts = pc.utf8_slice_codeunits(paths.take(pa.array(rows)), 0, path_size)
            tails = pc.utf8_slice_codeunits(ends, -host_size)
            coded = pc.binary_join_element_wise(tails, starts, "").dictionary_encode()
            found = self.find(coded.dictionary.to_pylist())
            best[rows] = found[coded.indices.to_numpy()]
        return best


@cache
def _mapped(name: str) -> RuleFile:
    return RuleFile(SparkFiles.get(name))


def write_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Write the rules to the shared storage and hand them to all executors; returns their name.

    A rule is a verdict ('allow' or 'block'), a host and the beginning of a path.
    Hosts are lower-cased; of rules that repeat a host and path the last counts.
    The list passes through the Spark driver once, as the caller's parameter that it
    is; it takes about 25 bytes a rule beside the text.
    """
    address = new_run_dir(spark, "url-rules")
    system, path = file_system(address)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        out.write(RuleFile.content(rules))
    spark.sparkContext.addFile(address)
    return address.rsplit("/", 1)[1]


def judge_urls(pages: DataFrame, rules: str, unlisted: str = "allow") -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict.

    ``rules`` comes from :func:`write_rules`. The host runs from the first "://" to
    the next "/", "?" or "#", with A to Z in lower case; the path follows it up to
    "?" or "#". Both are empty where the url is null or has no "://". The longest
    rule that fits decides (host and path counted together, the longer host at
    equal length); without one, rule is null and the verdict is ``unlisted``. Repeated rows
    give repeated results; columns other than page_id and url are ignored.
    """
    def judge(batches):
        known = _mapped(rules)
        for batch in batches:
            best = known.judge(batch.column("host"), batch.column("path"))
            yield pa.RecordBatch.from_arrays([
                *batch.columns,
                pa.array([known.rule(k).decode() if k >= 0 else None for k in best], pa.string()),
                pa.array([VERDICTS[known.allowed[k]] if k >= 0 else unlisted for k in best],
                         pa.string())], [*batch.schema.names, "rule", "verdict"])

    def part(k):
        return F.coalesce(F.regexp_extract("url", ADDRESS, k), F.lit(""))

    lower = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.select(F.col("page_id").cast("bigint"), lower.alias("host"),
                        part(2).alias("path")).mapInArrow(judge, JUDGED)
