"""Small made-up corpora with the odd cases that every text operation must take."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

ODD = [None, "", " \n\t ", "one", "Two words", "é ü 日本 😀", "again " * 400, "no\x0bbreak\x1fhere " * 9, "x" * 50_000]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def made_up_texts(count: int, seed: int = 1) -> list[str | None]:
    """Invented prose; about half of the texts copy a stretch of another, whole or with changes."""
    chosen = random.Random(seed)
    vocabulary = ["".join(chosen.choice("abcdeghilmnoprstu") for _ in range(chosen.randrange(2, 9))) for _ in range(900)]
    texts: list[str | None] = []
    for _ in range(count):
        own = [chosen.choice(vocabulary) for _ in range(chosen.randrange(3, 260))]
        if texts and chosen.random() < 0.5:
            other = words(chosen.choice(texts))
            kept = [w if chosen.random() > chosen.choice((0, 0.02, 0.1)) else chosen.choice(vocabulary) for w in other]
            own = kept if chosen.random() < 0.6 else own[:50] + kept + own[50:]
        texts.append("".join(w + chosen.choice((" ", " ", " ", "\n", "  ")) for w in own))
    return texts + ODD


def documents(spark, texts: list[str | None]):
    """A documents table; its last row stands twice."""
    rows = [(i, text, "en", [f"s{i % 5}", None][i % 7 == 0], len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(4)
