"""The tree of shared beginnings against a plain dictionary of all prefixes. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from shoplens.llm import turntree

SCHEMA = "conv_id long, turn long, role string, text string, at string"


def chats(seed: int) -> list[tuple]:
    """Conversations that branch off from earlier ones, with nulls, repeated rows and tied turn numbers."""
    rng = random.Random(seed)
    found: list[list[tuple]] = [[]]
    for _ in range(60):
        start = rng.choice(found)
        found.append(start[:rng.randint(0, len(start))] + [(rng.choice(["user", "", None]), rng.choice(["a", "bb", "", None, "é中"]))
                                                           for _ in range(rng.randint(0, 7))])
    rows = [(i * 7, t or None, *turn, "clash") for i, chat in enumerate(found) for t, turn in enumerate(chat)]
    rows += [(3, 1, "user", "same", "")] * 3 + [(None, 0, "user", "nobody", "")] + [(5, t, "user", "long", "") for t in range(40)]
    rng.shuffle(rows)
    return rows


def expected(rows: list[tuple], extra: list[int]) -> set[tuple]:
    grouped: dict[int, list[tuple]] = {i: [] for i in extra}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            grouped.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for _, _, role, text in sorted(turns)) for c, turns in grouped.items()}
    members: dict[tuple, list[int]] = {}
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members.setdefault(paths[c][:d], []).append(c)
    result = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n and m for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if paths[c] == node)
        result.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                    sum(bool(m) and m[:-1] == node for m in members), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return result


@pytest.mark.parametrize("piece", [2, 4096])
def test_tree(spark, monkeypatch, piece):
    monkeypatch.setattr(turntree, "PIECE_ROWS", piece)
    monkeypatch.setattr(turntree, "PIECE_IDS", piece * 8)
    rows, extra = chats(piece), [1, 1000]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    nodes, ends = turntree.prefix_tree(turns, spark.createDataFrame([(i,) for i in extra], "conv_id long"))
    found = nodes.join(turntree.end_digests(ends), ["depth", "x", "y"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert {tuple(r) for r in found} == expected(rows, extra) and len(found) == len(expected(rows, extra))


def test_no_turns(spark):
    nodes, ends = turntree.prefix_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == [] and turntree.end_digests(ends).collect() == []
