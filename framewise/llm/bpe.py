"""Byte-pair vocabularies with word ends, read from a tokenizer's JSON file."""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import regex

_SEPARATORS = re.compile("[\x1c-\x1f]").search


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordVocabulary:
    """Merges, ids and word splitting of one tokenizer file.

    Covers byte-level vocabularies that lower-case, cut a text into words by
    a pattern and mark each word's last symbol; anything else is refused.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if (kinds, model["type"], [p["type"] for p in split]) != (
                ["NFC", "Replace", "Lowercase"], "BPE", ["Split", "ByteLevel"]):
            raise ValueError("only lower-casing byte-level vocabularies with word ends are supported")
        self.ids: dict[str, int] = dict(model["vocab"])
        #: By rank: the ids of a merge's left, right and joined symbol.  A low rank merges first.
        self.left, self.right, self.joined = (
            [self.ids[x] for x in column] for column in zip(*((a, b, a + b) for a, b in model["merges"]), strict=True))
        #: Rank of each pair that merges: ``ranks[left][right]``.
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(self.ids.values()) + 1)]
        for rank, (a, b) in enumerate(zip(self.left, self.right, strict=True)):
            self.ranks[a][b] = rank
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids |= special
        self.special = frozenset(special)
        self.tokens = [""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            self.tokens[i] = token
        self._cut = re.compile("(" + "|".join(map(re.escape, special)) + ")").split if special else None
        self._words = regex.compile(split[0]["pattern"]["Regex"]).findall
        letters = byte_letters()
        self._inner = [self.ids[x] for x in letters]
        self._last = [self.ids[x + model["end_of_word_suffix"]] for x in letters]

    def chunks(self, text: str | None) -> list[str]:
        """The text cut at white space and around special strings, which come out whole.

        Words never reach over a cut, so a chunk's tokens don't depend on its neighbours.
        """
        if not text:
            return []
        # str.split() also cuts at four control characters that the pattern takes for text.
        split = regex.compile(r"\S+").findall if _SEPARATORS(text) else str.split
        if self._cut is None or not any(s in text for s in self.special):
            return split(text)
        out: list[str] = []
        for part in self._cut(text):
            out += [part] if part in self.special else split(part)
        return out

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk that is no special string, in order."""
        text = self._normal(chunk)
        return [text] if text.isalpha() else self._words(text)

    @staticmethod
    def _normal(text: str) -> str:
        if not text.isascii():
            # Letters are lower-cased one by one: a final capital sigma gets no form of its own.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def symbols(self, word: str) -> list[int]:
        """The id of one symbol per UTF-8 byte, the last one marked as the word's end."""
        data = word.encode()
        out = [self._inner[b] for b in data]
        out[-1] = self._last[data[-1]]
        return out


@lru_cache(maxsize=2)
def vocabulary(text: str) -> WordVocabulary:
    """The vocabulary of a tokenizer file's text, parsed once per process."""
    return WordVocabulary(text)
