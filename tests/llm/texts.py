"""Small invented texts for the corpus tests, with copies, near copies, nulls and other odd rows."""

from __future__ import annotations

import random
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def invented(seed: int, rows: int = 120) -> list[tuple]:
    """Rows ``(doc_id, text, score)``; the last column clashes with names that operators use."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéßn", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = []
    for _ in range(rows):
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.45:
            changed = (rng.choice(texts) or "").split(" ")
            for _ in range(rng.randint(1, 3)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts.append(" ".join(changed))
        else:
            texts.append("\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 5))))
    texts += [None, "", "  \n\t", "One", "one", "two words", "Two  words", "a a a a a a a", "ü" * 300, "x " * 9000]
    return [(i, t, "kept") for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, score string"
EMPTY: list[tuple] = []
