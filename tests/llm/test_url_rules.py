"""URL rules against a plain search of all rules; addresses are made up for the tests."""

from __future__ import annotations

import random

import pytest
import xxhash

from questionnaire_spark.llm import url_rules

RULES = [("allow", "org", "/"), ("block", "a.org", "/x"), ("allow", "b.a.org", "/"),
         ("block", "a.org", "/x/é"), ("block", "ORG", "/zz"), ("allow", "c", "")]


def plain_verdict(url):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end], rest[end:]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        path = path.split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h.lower() + p, v) for v, h, p in RULES
            if f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def urls():
    rng = random.Random(2)
    made = ["".join(["http://", ".".join(rng.choices(["a", "b", "org", "ORG", "xorg", "c"], k=3)),
                     rng.choice(["", "/", "/x", "/x/é?q=/zz", "/zz#f", "?u=://a.org/x", "/y"])])
            for _ in range(300)]
    return [*made, None, "", "a.org/x", "://", "http://a.org://x", "x\nhttp://a.org/x\n", "." * 5000]


def test_longest_rule_decides(spark):
    rows = [(k, url, "spare") for k, url in enumerate(urls())]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string").repartition(3)
    found = url_rules.judge_urls(pages, url_rules.write_rules(spark, RULES))
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {
        k: plain_verdict(url) for k, url, _ in rows}
    assert found.where("false").count() == url_rules.judge_urls(
        pages.limit(0), url_rules.write_rules(spark, []), "block").count() == 0


@pytest.mark.parametrize("digest", [xxhash.xxh64_intdigest, len, lambda data: 7])
def test_rules_that_share_a_digest_are_told_apart(tmp_path, digest):
    (tmp_path / "rules").write_bytes(url_rules.RuleFile.content(RULES, digest))
    rules = url_rules.RuleFile(str(tmp_path / "rules"), digest)
    texts = [f"{h.lower()}{p}" for _, h, p in RULES]
    found = rules.find([*texts, "org/q", "zzz"])
    assert [rules.rule(k).decode() for k in found[:-2]] == texts and list(found[-2:]) == [-1, -1]


def test_rules_need_a_host():
    with pytest.raises(ValueError, match="host"):
        url_rules.RuleFile.content([("block", "", "/x")])
