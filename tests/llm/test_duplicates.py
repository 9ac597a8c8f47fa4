"""Exact, near, line and span duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import lines, storage
from shoplens.llm.components import connected_components
from shoplens.llm.exact import sort_duplicates
from shoplens.llm.lines import line_classes, repeated_lines, similar_links, without_lines
from shoplens.llm.near import near_duplicate_groups
from shoplens.llm.spans import remove_repeats
from tests.llm.texts import EMPTY, LOWER, SCHEMA, invented, words


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_exact_groups(spark, keep, choose):
    rows = invented(1)
    groups: dict[str, list[int]] = {}
    for i, text, _ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    found = {r.doc_id: r for r in sort_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), keep=keep).collect()}
    assert len(found) == len(rows)
    for text, members in groups.items():
        for i in members:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (choose(members), len(members), i == choose(members))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_group_over_many_partitions(spark):
    rows = [(i, "Same text", "") for i in range(3000)] + [(None, "same text", "")]
    found = sort_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(0, 3001)}
    assert [r.doc_id for r in found if r.kept] == [0]


def near_groups(rows: list[tuple], size: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text, _ in rows:
        w = words(text)
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_groups(spark, size):
    rows = invented(2)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), shingle_words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(rows, size)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (7, 7)], "a long, b long")
    assert {(r.id, r.component) for r in connected_components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (51, 50)}


def test_repeated_lines(spark):
    rows = invented(3)
    earlier, expected = [], set()
    for i, text, _ in rows:
        for k, line in enumerate((text or "").split("\n")):
            own = set(words(line))
            if own:
                if any(100 * len(own & other) >= 80 * len(own | other) for other in earlier):
                    expected.add((i, k))
                earlier.append(own)
    docs = spark.createDataFrame(rows, SCHEMA)
    removed = repeated_lines(docs)
    assert {(r.doc_id, r.line) for r in removed.collect()} == expected
    left = {r.doc_id: r.text for r in without_lines(docs, removed).collect()}
    assert len(left) == len(rows) and left[rows[-10][0]] is None
    for i, text, _ in rows:
        if text is not None:
            assert left[i] == "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in expected)


def test_many_similar_lines_are_not_compared_with_each_other(spark, monkeypatch):
    # invented lines: all have nineteen of twenty words in common
    rows = [(i, " ".join([f"word{w}" for w in range(19)] + [f"own{i}"])) for i in range(150)]
    compared, confirm = [], lines._confirmed

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(lines, "_confirmed", counted)
    removed = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(removed.collect()) == [(i, 0) for i in range(1, 150)]
    assert sum(compared) < 2 * len(rows)


def test_pairs_of_many_similar_lines_are_never_made(spark, monkeypatch):
    # invented lines: all have nineteen of twenty words in common
    rows = [(i, " ".join([f"word{w}" for w in range(19)] + [f"own{i}"])) for i in range(150)]
    made, similar_pairs = [], lines.similar_pairs

    def counted(once, percent):
        made.append((pairs := similar_pairs(once, percent)).count())
        return pairs

    monkeypatch.setattr(lines, "similar_pairs", counted)
    assert repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 149
    assert sum(made) < len(rows)


def test_word_counts_take_little_room_in_the_query_plan(spark, capsys):
    docs = spark.createDataFrame([(1, "some words of a line")], "doc_id long, text string")
    docs.select(lines._commonness(docs).alias("commonness")).explain(extended=True)
    assert len(capsys.readouterr().out) < 1_000_000


def test_line_links_and_classes(spark):
    rows = invented(3)
    places: dict[str, list[tuple[int, int]]] = {}
    for i, text, _ in rows:
        for k, line in enumerate((text or "").split("\n")):
            if words(line):
                places.setdefault(line, []).append((i, k))
    sets = {found[0]: set(words(line)) for line, found in places.items()}
    links = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    docs = spark.createDataFrame(rows, SCHEMA)
    pairs = similar_links(docs.select(F.col("doc_id").alias("id"), F.posexplode(F.split("text", "\n")).alias("line", "text"))).collect()
    assert len(pairs) == len(links) and {(tuple(r.place_a), tuple(r.place_b)) for r in pairs} == links
    group = {first: first for first in sets}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {place: low if g == high else g for place, g in group.items()}
    partners = Counter(place for link in links for place in link)
    later = {b for _, b in links}
    expected = {(place, group[found[0]], len(found) - 1, partners[found[0]], place != found[0] or found[0] in later)
                for found in places.values() for place in found if len(found) > 1 or partners[found[0]]}
    found = line_classes(docs).collect()
    assert len(found) == len(expected)
    assert {((r.doc_id, r.line), (r.class_id, r.class_line), r.copies, r.links, r.removed) for r in found} == expected


def test_repeated_spans(spark):
    rows = invented(4) + [(900, "ab" * 160, ""), (901, "q" * 199, ""), (902, "q" * 199, "")]
    texts = {i: (text or "").encode() for i, text, _ in rows}
    seen = Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect():
        data = texts[r.doc_id]
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 199):
            if seen[data[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(data), gone.sum(), hashlib.sha256(kept).hexdigest())
        assert r.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_intermediate_tables_of_repeated_spans_are_deleted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_dir", lambda _: str(tmp_path))
    found = remove_repeats(spark.createDataFrame(invented(5), SCHEMA))
    kept = {column for table in tmp_path.iterdir() for column in spark.read.parquet(str(table)).columns}
    assert found.count() == len(invented(5)) and "windows" in kept and not kept & {"text", "hashes", "anchor"}


def test_repeated_spans_without_ids(spark):
    shared = "".join(chr(97 + k * k % 23) + str(k) for k in range(120))
    rows = [(None, f"first {shared}", ""), (None, f"{shared} second", ""), (None, "third", ""), (None, None, "")]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = [hashlib.sha256(text).hexdigest() for text in (b"first ", b" second", b"third", b"")]
    assert {r.doc_id for r in found} == {None} and sorted(r.kept_sha256 for r in found) == sorted(kept)


@pytest.mark.parametrize("operator", [sort_duplicates, near_duplicate_groups, repeated_lines, line_classes, remove_repeats])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame(EMPTY, SCHEMA)).collect() == []
