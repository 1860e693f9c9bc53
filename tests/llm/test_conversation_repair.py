"""Conversation repair against a search of all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from questionnaire_spark.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, edit int"
NAMES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def all_repairs(turns):
    """Every repair of a few turns with at most two inserted turns in a row: cost, letters, text."""
    def follow(done, cost, letters, kept, inserted):
        roles = "".join(role[0] for role, _ in kept)
        body = roles.removeprefix("s")
        if body != ("ua" * len(body))[:len(body)]:
            return
        if done == len(turns) and len(body) % 2 == 0 and (body or not roles):
            yield cost, letters, "\n".join(f"{role}:{text}" for role, text in kept)
        if inserted < 2:
            for role in ("user", "assistant"):
                yield from follow(done, cost + 2, letters + "I", [*kept, (role, "")], inserted + 1)
        if done < len(turns):
            role, text, must_go, unfinished = turns[done]
            yield from follow(done + 1, cost + 3, letters + "D", kept, 0)
            if not must_go:
                yield from follow(done + 1, cost + unfinished, letters + "K",
                                  [*kept, (role, text)], 0)
                for other in ("user", "assistant"):
                    yield from follow(done + 1, cost + 2 + unfinished, letters + "R",
                                      [*kept, (other, text)], 0)
    return follow(0, 0, "", [], 0)


@pytest.mark.parametrize("run", [1, 2, 12])
def test_cheapest_repair_of_all(monkeypatch, run):
    monkeypatch.setattr(repair, "RUN", run)
    rng = random.Random(run)
    for _ in range(60):
        turns = [(NAMES[rng.choice("suuaax")], f"text {k}", rng.random() < 0.2, rng.random() < 0.3)
                 for k in range(rng.randint(0, 4))]
        rows = [{"conv_id": 1, "turn": k, "role": role, "text": text, "fault": None,
                 "mark": repair.DOOMED if gone else (role[0] if role != "tool" else "x").upper()
                 if unfinished else (role[0] if role != "tool" else "x")}
                for k, (role, text, gone, unfinished) in enumerate(turns)]
        *kept, found = repair.Repair(1).run(rows)
        text = "\n".join(f"{row['role']}:{row['text']}" for row in kept)
        assert (found["cost"], found["audit"], text) == min(all_repairs(turns))


def test_faults_gaps_and_odd_rows(spark):
    rows = [(1, 0, "user", "Why?", 1), (1, 1, "assistant", "Because.", 1),
            (1, 1, "assistant", "Because.", 1), (1, 5, "user", "and so", 1),
            (1, 6, "user", " \t\n", 1),
            (2, None, None, None, 1), (None, 3, "user", "Hello.", 1),
            (3, None, "system", "Be kind!", 1), (3, 7, "user", "é?\n", 1)]
    found = repair.summarise_repairs(repair.repair_conversations(
        spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    got = {r.conv_id: tuple(r)[1:] for r in found}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (3, 1, 1, 1, 2, 9, "KKDDD", digest("user:Why?", "assistant:Because.")),
        2: (0, 1, 0, 0, 0, 3, "D", digest()),
        None: (0, 0, 0, 0, 0, 2, "KI", digest("user:Hello.", "assistant:")),
        3: (0, 0, 0, 0, 0, 2, "KKI", digest("system:Be kind!", "user:é?\n", "assistant:"))}


def test_long_conversation_is_read_in_runs():
    rows = ({"conv_id": 1, "turn": k, "role": "user", "text": "t.", "fault": None, "mark": "u"}
            for k in range(3000))
    *kept, found = repair.Repair(1).run(rows)
    assert found["cost"] == 3000 and found["audit"] == "KR" * 1500 and len(kept) == 3000


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.summarise_repairs(repair.repair_conversations(empty)).count() == 0
