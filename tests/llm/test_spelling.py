"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shoplens.llm import spelling
from tests.llm.texts import EMPTY, LOWER, SCHEMA


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return rows


def misspelt(seed: int) -> list[str]:
    """Invented words, and the same words with single errors."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abéÿ", k=rng.randint(4, 8))) for _ in range(60)] + ["a" * 300, "a" * 299, "a" * 150 + "b" + "a" * 149]
    for _ in range(300):
        w = rng.choice(words)
        at = rng.randrange(len(w))
        words.append(rng.choice([w[:at] + w[at + 1:], w[:at] + "a" + w[at:], w[:at] + "é" + w[at + 1:]]))
    return words


@pytest.mark.parametrize("block", [4, 512])
def test_variants(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(block)
    counts = {w: int(2 ** rng.uniform(0, 12)) for w in misspelt(block)}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in found} == expected(counts) and len(found) == len(expected(counts))


def test_word_counts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTER_WORDS", 5)
    texts = ["One ONE one's", "Été ÉTÉ été×2÷x", "中文abc中d", "", None, "a1b_c-d\n\te", "naïve " * 500]
    runs = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = spelling.word_counts(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.word: r.n for r in found} == runs and len(found) == len(runs)


def test_no_words(spark):
    docs = spark.createDataFrame(EMPTY, SCHEMA)
    assert spelling.spelling_variants(spelling.word_counts(docs)).collect() == []
