"""Fast token ids of a word-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

The vocabulary marks word ends, lower-cases and drops white space. Most words of a corpus are spelt with plain Latin
letters; those are split here and merged by ``tiktoken``, which is several times faster. Any other word is left to
``tokenizers`` itself. Both give the ids that ``Tokenizer.encode`` gives for the whole text.
"""

from __future__ import annotations

import json
from functools import cache

import regex
import tiktoken
from tokenizers import Tokenizer

#: Words remembered at most before the memory is emptied; it holds about 200 bytes a word.
REMEMBERED_WORDS = 500_000
#: Printable ASCII and the Latin-1 letters that lower-casing and normalising treat one by one.
_PLAIN = regex.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: A byte that UTF-8 never uses stands for the end of a word.
_WORD_END = b"\xff"


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordPieces:
    """Token ids of texts; one instance per vocabulary file and process."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._whole = Tokenizer.from_str(json.dumps(spec))
        self._special = {t["content"] for t in spec["added_tokens"]}
        self._split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        alphabet, end = _byte_alphabet(), spec["model"]["end_of_word_suffix"]
        vocabulary = spec["model"]["vocab"]

        def as_bytes(token: str) -> bytes:
            body, closed = (token[:-len(end)], _WORD_END) if token.endswith(end) else (token, b"")
            return bytes(alphabet[c] for c in body) + closed

        ranks = {bytes([b]): b for b in range(256)}
        own = {b: vocabulary.get(c, 0) for c, b in alphabet.items()}
        self._ids = [own.get(b, 0) for b in range(256)]
        for c, b in alphabet.items():
            ranks[bytes([b]) + _WORD_END] = len(self._ids)
            self._ids.append(vocabulary[c + end])
        for left, right in spec["model"]["merges"]:
            merged = as_bytes(left + right)
            if merged not in ranks:
                ranks[merged] = len(self._ids)
                self._ids.append(vocabulary[left + right])
        self._merger = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe
        self._known: dict[str, list[int]] = {}

    def _word(self, word: str) -> list[int]:
        if word.isascii():
            if word.isalpha():
                return [self._ids[i] for i in self._merger.encode_single_piece(word.lower().encode() + _WORD_END)]
            if word[-1:] in (".", ",") and word[:-1].isalpha():
                return self._remembered(word[:-1]) + self._remembered(word[-1])
        if not _PLAIN.fullmatch(word) or any(s in word for s in self._special):
            return self._whole.encode(word, add_special_tokens=False).ids
        ids, merge, names = [], self._merger.encode_single_piece, self._ids
        for part in self._split.findall(word.lower()):
            ids += [names[i] for i in merge(part.encode() + _WORD_END)]
        return ids

    def _remembered(self, word: str) -> list[int]:
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= REMEMBERED_WORDS:
                self._known.clear()
            found = self._known[word] = self._word(word)
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a text without special tokens around it."""
        known, ids = self._known, []
        for word in text.replace("\n", " ").split(" "):
            found = known.get(word)
            ids += self._remembered(word) if found is None else found
        return ids


@cache
def word_pieces(path: str) -> WordPieces:
    """The encoder of a vocabulary file, built once per process."""
    return WordPieces(path)
