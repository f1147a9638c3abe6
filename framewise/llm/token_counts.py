"""Token counts by merging each word's symbols, without looking up a single id."""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from framewise.llm.bpe import WordVocabulary, vocabulary

PLACE = 40  # bits of a heap entry that hold the place in the word


def count_merged(symbols: list[int], v: WordVocabulary) -> int:
    """Number of symbols left once no adjacent pair can merge.

    A heap gives the pair of lowest rank (leftmost on a tie), a linked list
    its neighbours; each merge takes one symbol away.  A heap entry holds the
    rank above the place.
    """
    size, ranks, lefts, rights = len(symbols), v.ranks, v.left, v.right
    after, before = [*range(1, size), -1], list(range(-1, size - 1))
    heap = [ranks[a][b] << PLACE | i for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if b in ranks[a]]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        rank, i = entry >> PLACE, entry & (1 << PLACE) - 1
        j = after[i]
        if symbols[i] != lefts[rank] or symbols[j] != rights[rank]:
            continue  # one of the two has merged since
        joined = symbols[i] = v.joined[rank]
        symbols[j] = -1
        size -= 1
        k = after[i] = after[j]
        if k >= 0:
            before[k] = i
            if (new := ranks[joined].get(symbols[k])) is not None:
                heappush(heap, new << PLACE | i)
        h = before[i]
        if h >= 0 and (new := ranks[symbols[h]].get(joined)) is not None:
            heappush(heap, new << PLACE | h)
    return size


class Counts(dict):
    """Token count per chunk of text, remembered up to ``limit`` chunks and as many words."""

    def __init__(self, words: WordVocabulary, limit: int = 600_000):
        super().__init__()
        self.vocabulary, self.limit = words, limit
        self.of_word: dict[str, int] = {}

    def __missing__(self, chunk: str) -> int:
        if max(len(self), len(self.of_word)) >= self.limit:
            self.clear()
            self.of_word.clear()
        count = int(chunk in self.vocabulary.special)
        for word in () if count else self.vocabulary.words(chunk):
            if word not in self.of_word:
                self.of_word[word] = count_merged(self.vocabulary.symbols(word), self.vocabulary)
            count += self.of_word[word]
        self[chunk] = count
        return count


@lru_cache(maxsize=2)
def _counts(tokenizer: str) -> Counts:
    return Counts(vocabulary(tokenizer))


def count_tokens(text: str, tokenizer: str) -> Column:
    """Token count (long) of the text column named ``text``.

    ``tokenizer`` is the content of a tokenizer's JSON file.  Null and empty
    texts have no tokens; whole texts are counted, whatever their length.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = _counts(tokenizer)
        chunks = counts.vocabulary.chunks
        return pd.Series([sum(map(counts.__getitem__, chunks(t))) for t in texts], dtype="int64")

    return count(F.col(text))
