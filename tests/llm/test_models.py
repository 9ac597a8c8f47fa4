"""Quality, languages, main text, benchmark leaks, packing and archives on small invented rows."""

from __future__ import annotations

import gzip
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_benchmark_leaks
from shoplens.llm import language, quality
from shoplens.llm.archives import parse_records, read_archives, write_archives
from shoplens.llm.decontamination import find_leaks
from shoplens.llm.extraction import bundled_pages, extract_text, train
from shoplens.llm.htmltree import parse
from shoplens.llm.packing import document_pieces, pack, pack_pieces
from shoplens.llm.storage import new_path
from shoplens.llm.wordpieces import word_pieces
from tests.llm.texts import EMPTY, SCHEMA, invented

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    plain = lambda: " ".join(rng.choices("the of and house river walks slowly under".split(), k=30)) + "."
    rows = [(i, plain() if i % 3 else plain().upper().replace(" ", "!! "), "x") for i in range(300)] + [(300, None, "x"), (301, "", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(999, 1), (5, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality.score_documents(docs, quality.fit(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert scored[300] == scored[301] and 0 <= scored[300] <= 1
    unlabelled = quality.fit(docs, labels.limit(0))
    assert {r.score for r in quality.score_documents(docs, unlabelled).collect()} == {0.5}


def test_languages(spark):
    rng = random.Random(6)
    vocabulary = {"en": "the house and with there thing", "de": "das Haus und schön mit nicht", "fr": "la maison et avec très où"}
    rows = [(i, " ".join(rng.choices(vocabulary[lang].split(), k=12)), lang) for i, lang in enumerate(list(vocabulary) * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 + 3", "en"), (902, "the house", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.fit(docs.where("doc_id % 2 = 0"))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "en"] and found[901].score == 0
    nothing = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_held_out_texts_are_not_learned_from(spark):
    words = {"en": "the house and with there thing", "de": "das Haus und schön mit nicht"}
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(list(words) * 60)]
    paths = []
    for held_out_text in (None, "entirely other words und ganz andere Wörter"):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        if held_out_text:
            docs = docs.withColumn("text", F.when(quality.held_out("doc_id", 4, 2), F.lit(held_out_text)).otherwise(F.col("text")))
        paths.append(new_path(spark, "languages"))
        docs.write.parquet(f"{paths[-1]}/documents.parquet")
    before, after = ({r.doc_id: r for r in language.document_languages(spark, path).collect()} for path in paths)
    learned = [i for i, r in before.items() if not r.held_out]
    assert 0 < len(learned) < len(rows) and all(before[i].lang_pred == after[i].lang_pred for i in learned)
    assert [before[i].score for i in learned] == pytest.approx([after[i].score for i in learned], abs=1e-5)


def test_main_text(spark):
    comment = "<p>A reader writes a rather long comment about all of this.</p>"
    pages = {
        1: '<head><title>t</title><script>a="</p>"</script></head><body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1>'
           '<p>One\n  two<br>three<p>x<div class="ad">Buy</div></article><footer>&copy;</footer></body>',
        2: f'<div class=header>Site</div><div class="post"><p>Text.</p><div id="comments">{comment * 12}</div></div><form>Name</form>',
        3: None, 4: "", 5: "<nav>a</nav>"}
    docs = spark.createDataFrame([(i, h, "old") for i, h in pages.items()], "page_id int, html string, text string")
    found = {r.page_id: r.text for r in extract_text(docs, train(bundled_pages())).collect()}
    assert found == {1: "A & B\nOne two three\nx", 2: "Text.", 3: "", 4: "", 5: ""}


@pytest.mark.parametrize("tag", [
    '<svg class="icon" />', "<svg/>", '<svg aria-label="a > b" viewBox="0 0 1 1"/>', "<math/>", '<svg-icon name="x"></svg-icon>',
    '<video-js id="v"></video-js>', "<title-bar></title-bar>", "<svg><text>drawn</text></svg>", '<svg\nwidth="1"><path d="M0"/></svg>'])
def test_text_after_icons_and_custom_elements(tag):
    found = [node.text for node in parse(f"<article><p>Before {tag}it.</p><p>After it.</p></article>") if node.text]
    assert found == ["Before it.", "After it."]


def test_leaks(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(20 + i))) for i in range(8)] + [(50, None), (51, " "), (52, "only three words")]
    edited = items[7][1].split()
    edited[0] = "other"
    rows = [(1, "before it " + items[2][1].upper() + "\nafter", ""), (2, " ".join(edited), ""), (3, items[3][1][:40], ""),
            (4, None, ""), (5, "Only three  words", ""), (6, "clean text of no interest to anyone here", ""), (7, items[1][1] + " " + items[4][1], "")]
    found = find_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id, r.start) for r in found.collect()} == {(1, 2, 2), (2, 7, 0), (5, 52, 0), (7, 1, 0), (7, 4, 21)}


def test_leaks_without_document_ids(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(3)]
    rows = [(None, "begins " + items[0][1], ""), (None, items[2][1], ""), (None, "clean text of no interest to anyone here", ""), (None, None, "")]
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id int, text string")
    assert {(r.doc_id, r.item_id, r.start) for r in find_leaks(docs, benchmark).collect()} == {(None, 0, 1), (None, 2, 0)}
    folder = new_path(spark, "test-leaks")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    assert {r.text for r in drop_benchmark_leaks(spark, docs, folder).collect()} == {rows[2][1], None}


def test_word_pieces_equal_the_library():
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdefghinorstuABC'.,!?01éÉßüΣ \n\t", k=60)) for _ in range(800)] + ["a<|endoftext|>b <|endoftext|>", "", " "]
    whole = Tokenizer.from_file(VOCABULARY)
    assert all(word_pieces(VOCABULARY).encode(t) == whole.encode(t, add_special_tokens=False).ids for t in texts)


def test_packing(spark):
    rows = invented(8)
    pieces = pack_pieces(document_pieces(spark.createDataFrame(rows, SCHEMA), VOCABULARY, 64), 64).collect()
    places: dict[int, list[tuple[int, int]]] = {}
    for r in pieces:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 64
    assert {r.doc_id for r in pieces} == {i for i, _, _ in rows}
    lengths = np.random.default_rng(9).integers(1, 65, 5000)
    assert len(set(pack(lengths, 64)[0])) <= 1.03 * lengths.sum() / 64
    assert pack_pieces(document_pieces(spark.createDataFrame(EMPTY, SCHEMA), VOCABULARY)).collect() == []


def test_archives_round_trip(spark):
    long = "<p>WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" + "é" * 90
    rows = [(4, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, long), (5, "u", "short"), (6, "u", "short"), (7, "u", None)]
    path = new_path(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {int(r.id): r for r in read_archives(spark, path).collect()}
    assert {i: (r.kind, r.refers_to) for i, r in found.items()} == {
        2: ("response", None), 3: ("revisit", "2"), 4: ("revisit", "2"), 5: ("response", None), 6: ("response", None), 7: ("response", None)}
    assert found[2].payload_bytes == len(long.encode()) and found[2].url == "http://bX: y" and found[7].payload_bytes == 0
    assert list(parse_records(gzip.decompress(gzip.compress(b"")))) == []


@pytest.mark.parametrize("rows", [EMPTY])
def test_empty_corpus(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_documents(docs, quality.fit(docs, labels)).collect() == []
    assert find_leaks(docs, spark.createDataFrame([], "item_id int, text string")).collect() == []
