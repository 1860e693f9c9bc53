"""Documents made up for the tests: repeats, near copies, odd white space, nulls."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, spans string, part int"
WORDS = "the of and stone river quiet letters mountain by écrit straße niño".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(words))


def made_documents() -> list[tuple]:
    """Rows with two columns whose names the jobs use themselves."""
    rng = random.Random(4)
    passages = [prose(rng, rng.randint(50, 90)) for _ in range(6)]
    texts = []
    for _ in range(150):
        text = prose(rng, rng.randint(0, 200))
        for passage in rng.sample(passages, rng.randint(0, 2)):
            at = rng.randint(0, len(text))
            text = text[:at] + passage[rng.randint(0, 60):] + text[at:]
        texts.append(text)
    base = prose(rng, 300).split()
    for _ in range(20):  # near copies of one text
        words = list(base)
        for _ in range(rng.randint(0, 10)):
            words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    texts += [texts[5], texts[5], None, "", " ", "a" * 1500, "ab" * 700, "é" * 201, "One word",
              "  two\n\n lines\t\n", "tab and blanks \n x", "nul\0 here", "\x1c odd",
              "<|endoftext|> said <|startoftext|>x", "it's 12,5 % — 😀 aaaaaaa", "A b C d\ne f"]
    return [(k, text, "other", 1) for k, text in enumerate(texts)]
