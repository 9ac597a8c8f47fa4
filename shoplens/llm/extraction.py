"""Main text of web pages, found by a graphical model over the tree of blocks.

Every block has one of three hidden states: content, frame (menus, notices, adverts, comments and the like) or
wrapper (holds content further inside, but is none itself). Potentials between parent and child say how states follow
each other down the tree; others tie a state to the tag, the names in ``class``, ``id`` and ``role``, and the length and
links of text. Sum-product messages from the leaves up and from the root down give exact marginals, and the runs of
text whose content marginal is above one half are the main text. All potentials are learned by counting on labelled
pages.

A null or empty page, and one without content, gives an empty text. Repeated rows give repeated results. Text length
is not limited.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.htmltree import Node, parse
from shoplens.sources.tables import read_table

CONTENT, FRAME, WRAPPER = 0, 1, 2
#: Invented pages, one a line; ``data-part`` marks where content and other parts begin. Capitals stand for filler text.
LABELLED_PAGES = Path(__file__).with_name("labelled_pages.txt")
#: Weight of what a text looks like: the texts of one part look alike, so they count less than independent evidence.
TEXT_WEIGHT = 0.25
_LAYOUT = frozenset("article aside body dialog footer form header main menu nav section".split())
_FILLER = {"SHORT": "word " * 4, "MEDIUM": "words of text, " * 5, "LONG": "a sentence with several words. " * 9,
           "TITLE": "title of several words ", "LINK": "<a href=x>link text</a>"}


def features(node: Node) -> list[str]:
    """What is seen of a node: tag and names of an element that opens a part, or length and share of links of a text."""
    if node.tag == "#text":
        size = min(len(node.text).bit_length() // 2, 4)
        return [f"text size {size}", "text links" if 2 * node.linked > len(node.text) else "text prose"]
    return [node.tag, *{f".{name}" for name in node.names}] if opens_part(node) else []


def opens_part(node: Node) -> int:
    """1 for elements that tend to begin another part of a page: named ones and those of page layout; else 0."""
    return int(bool(node.names) or node.tag in _LAYOUT)


def true_states(nodes: list[Node]) -> np.ndarray:
    """States of a labelled page: ``data-part`` holds for an element and all below it, down to the next mark."""
    states = np.full(len(nodes), FRAME)
    for i, node in enumerate(nodes[1:], 1):
        states[i] = {"main": CONTENT, "other": FRAME}.get(node.part, FRAME if states[node.parent] == FRAME else CONTENT)
    for i in range(len(nodes) - 1, 0, -1):
        if states[i] != FRAME and states[nodes[i].parent] == FRAME:
            states[nodes[i].parent] = WRAPPER
    return states


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``edges[child opens a part, parent state, child state]`` and, for each known feature, one per state."""

    edges: np.ndarray
    seen: dict[str, np.ndarray]

    def marginals(self, parents: np.ndarray, opening: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """Probability of each state for each node, by two passes of messages; parents come before children."""
        depth = np.zeros(len(parents), np.int64)
        for i in range(len(parents)):
            depth[i] = depth[parents[i]] + 1 if parents[i] >= 0 else 0
        levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
        upward, below = np.zeros_like(evidence), evidence.copy()
        for level in reversed(levels[1:]):
            upward[level] = _log_sum(self.edges[opening[level]] + below[level][:, None, :])
            np.add.at(below, parents[level], upward[level])
        belief = below.copy()
        for level in levels[1:]:
            others = belief[parents[level]] - upward[level]
            belief[level] += _log_sum(self.edges[opening[level]].transpose(0, 2, 1) + others[:, None, :])
            belief[level] -= belief[level].max(axis=1, keepdims=True)
        weights = np.exp(belief - belief.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """Main text of each page; the trees of all pages pass their messages together."""
        nodes: list[Node] = []
        parents, owners = [], []
        for number, page in enumerate(pages):
            shift = len(nodes)
            for node in parse(page or ""):
                nodes.append(node)
                parents.append(node.parent + shift if node.parent >= 0 else -1)
                owners.append(number)
        nothing = np.zeros(3)
        evidence = np.array([sum((self.seen.get(f, nothing) for f in features(node)), nothing) for node in nodes])
        content = self.marginals(np.array(parents), np.array([opens_part(n) for n in nodes]), evidence)[:, CONTENT]
        found: list[list[str]] = [[] for _ in pages]
        for node, owner, chance in zip(nodes, owners, content):
            if node.text and chance > 0.5:
                found[owner].append(node.text)
        return ["\n".join(texts) for texts in found]


def _log_sum(values: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of exponentials over the last axis."""
    top = values.max(axis=-1)
    return top + np.log(np.exp(values - top[..., None]).sum(axis=-1))


def train(pages: Iterable[str], smoothing: float = 0.01, rare: float = 1e-5) -> TreeModel:
    """Count states, their succession and their features on labelled pages.

    ``smoothing`` is added to the counts of succession. ``rare`` is added to those of features; it is small, so that
    one telling name, such as that of a comment section, outweighs much text that reads like an article.
    """
    edges, states, counts = np.full((2, 3, 3), smoothing), np.zeros(3), {}
    for page in pages:
        nodes = parse(page)
        truth = true_states(nodes)
        truth[0] = WRAPPER
        for node, state in zip(nodes[1:], truth[1:]):
            edges[opens_part(node), truth[node.parent], state] += 1
            states[state] += 1
            for name in features(node):
                counts.setdefault(name, Counter())[int(state)] += 1
    edges = np.log(edges / edges.sum(axis=2, keepdims=True))
    seen = {}
    for name, found in counts.items():
        share = np.array([found[s] + rare for s in range(3)]) / (states + 3 * rare)
        weight = TEXT_WEIGHT if name.startswith("text ") else 1.0
        seen[name] = weight * np.log(share / share.sum())
    return TreeModel(edges, seen)


def bundled_pages() -> list[str]:
    """The labelled pages that come with the library, with filler text put in."""
    pages = LABELLED_PAGES.read_text(encoding="utf-8")
    for name, text in _FILLER.items():
        pages = pages.replace(name, text)
    return pages.splitlines()


def extract_text(pages: DataFrame, model: TreeModel, html_col: str = "html", result_col: str = "text") -> DataFrame:
    """All other columns of ``pages`` and the main text of each; a column named like the result is replaced."""
    kept = [c for c in pages.columns if c not in (html_col, result_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                texts = model.main_texts(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string())], names=[*kept, result_col])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.select(*[f"`{c}`" for c in kept]).schema)
    return pages.select(f"`{html_col}`", *[f"`{c}`" for c in kept]).mapInArrow(run, f"{schema}`{result_col}` string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, train(bundled_pages())).withColumn("n_chars", F.char_length("text").cast("long"))
