"""Byte-pair encoding and decoding through an index of pair positions."""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from framewise.llm.bpe import WordVocabulary, vocabulary

END = -1   # stands after each word; no pair holds it
GONE = -2  # a symbol that its left neighbour has taken in


def merge_words(words: list[list[int]], v: WordVocabulary) -> list[bytes]:
    """Merge the symbols of many words at once; returns each word's ids as 32-bit integers.

    All words lie in one linked list.  An index maps each mergeable pair, by
    its rank, to all its positions; the lowest rank present is applied
    everywhere, and the neighbours of each merge are entered under their new
    pairs.  Words do not touch, so each sees its own pairs in rank order.
    """
    ranks = v.ranks
    symbols = [s for word in words for s in (*word, END)]
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    places: dict[int, list[int]] = {}
    active: list[int] = []

    def enter(rank: int, i: int) -> None:
        if rank in places:
            places[rank].append(i)
        else:
            places[rank] = [i]
            heappush(active, rank)

    for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)):
        if a != END and b in ranks[a]:
            enter(ranks[a][b], i)
    while active:
        rank = heappop(active)
        left, right, joined = v.left[rank], v.right[rank], v.joined[rank]
        here, follows = places.pop(rank), ranks[joined]
        if left == right:
            here.sort()  # in a run of equal symbols the leftmost pair goes first
        for n, i in enumerate(here):
            j = after[i]
            if symbols[i] != left or symbols[j] != right:
                continue  # one of the two has merged since
            h, k = before[i], after[j]
            symbols[i], symbols[j] = joined, GONE
            after[i], before[k] = k, i
            least = rank
            if (new := follows.get(symbols[k])) is not None:
                enter(new, i)
                least = new
            if h >= 0 and symbols[h] != END and (new := ranks[symbols[h]].get(joined)) is not None:
                enter(new, h)
                least = min(least, new)
            if least < rank:  # a lower rank appeared: it goes first
                for rest in here[n + 1:]:
                    enter(rank, rest)
                break
    flat = np.array(symbols, np.int64)
    flat = flat[flat != GONE]
    ends = np.flatnonzero(flat == END)
    data = flat.astype(np.int32).tobytes()
    return [data[4 * a:4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist(), strict=True)] if words else []


class Encoder:
    """Ids (as bytes) of chunks of text and of their words, remembered up to ``limit`` of each."""

    def __init__(self, words: WordVocabulary, limit: int = 500_000):
        self.vocabulary, self.limit = words, limit
        self.of_chunk: dict[str, bytes] = {}
        self.of_word: dict[str, bytes] = {}

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks not seen before; their new words are merged together."""
        if len(self.of_word) >= self.limit:
            self.of_word.clear()
        v, known = self.vocabulary, self.of_word
        cut = [() if c in v.special else v.words(c) for c in chunks]
        new = list(set(chain.from_iterable(cut)).difference(known))
        known.update(zip(new, merge_words([v.symbols(w) for w in new], v), strict=True))
        for chunk, words in zip(chunks, cut, strict=True):
            self.of_chunk[chunk] = (known[words[0]] if len(words) == 1 else
                                    np.int32(v.ids[chunk]).tobytes() if chunk in v.special else
                                    b"".join([known[w] for w in words]))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text begins and ends."""
        cut = [self.vocabulary.chunks(t) for t in texts]
        if len(self.of_chunk) >= self.limit:
            self.of_chunk.clear()
        new = list(set(chain.from_iterable(cut)).difference(self.of_chunk))
        for at in range(0, len(new), 50_000):
            self.learn(new[at:at + 50_000])
        found = [b"".join(map(self.of_chunk.__getitem__, chunks)) for chunks in cut]
        return np.frombuffer(b"".join(found), np.int32), np.cumsum([0, *map(len, found)]) // 4


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> Encoder:
    return Encoder(vocabulary(tokenizer))


def _encode(texts: pa.Array, tokenizer: str) -> pa.Array:
    flat, ends = _encoder(tokenizer).encode(texts.to_pylist())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def _decode(lists: pa.Array, tokenizer: str) -> pa.Array:
    tokens = vocabulary(tokenizer).tokens
    return pa.array([" ".join(map(tokens.__getitem__, x or ())) for x in lists.to_pylist()], pa.string())


def encode(text: str, tokenizer: str) -> Column:
    """Token ids (array<int>) of the text column named ``text``; none for null or empty texts.

    ``tokenizer`` is the content of a tokenizer's JSON file.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encode(texts, tokenizer)

    return ids(F.col(text))


def decode(ids: Column, tokenizer: str) -> Column:
    """Text of an array<int> column of token ids: the tokens joined by spaces, word ends marked."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return _decode(lists, tokenizer)

    return text(ids)


def round_trip(text: str, tokenizer: str) -> Column:
    """Struct of the text column's token ``ids`` and the ``text`` decoded from them.

    Spark would run an encoding function again for every function applied to its
    result; here each text is encoded once.
    """

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, tokenizer)
        return pa.StructArray.from_arrays([ids, _decode(ids, tokenizer)], ["ids", "text"])

    return both(F.col(text))
