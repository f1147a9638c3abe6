"""Score texts by the pseudo-likelihood of a masked window network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.common import WordCodes, prepare_workers

_CODES = WordCodes()


def tokens(text: bytes | None, size: int) -> np.ndarray:
    """Hash bin of each lower-cased word of a text."""
    words = text.lower().split() if text else []
    return np.fromiter(map(_CODES.__getitem__, words), np.int64, len(words)) % size


@dataclass
class WindowNetwork:
    """Predicts a token's class from the classes of its neighbours on both sides.

    ``group`` maps a token to its class, ``within`` holds the log share of
    each token in its class.  ``inputs`` has a vector per window place and
    class (the last class stands for places beyond the text); their sum goes
    through tanh to ``outputs``.
    """

    group: np.ndarray
    within: np.ndarray
    inputs: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray, classes: int = 128, hidden: int = 24, reach: int = 2,
              seed: int = 3) -> WindowNetwork:
        """Untrained network; frequent tokens get a class each, the others share the rest evenly by count."""
        order = np.argsort(-counts, kind="stable")
        group = np.empty(len(counts), np.int32)
        alone = classes * 3 // 4
        group[order[:alone]] = np.arange(alone)
        mass = np.cumsum(counts[order[alone:]] + 1.0)
        group[order[alone:]] = alone + np.minimum((mass - 1) / mass[-1] * (classes - alone), classes - alone - 1)
        smooth = counts + 0.5
        within = np.log(smooth / np.bincount(group, smooth, classes)[group]).astype(np.float32)
        rng = np.random.default_rng(seed)
        prior = np.log(np.bincount(group, smooth, classes) / smooth.sum())
        return cls(group, within, rng.normal(0, 0.1, (2 * reach, classes + 1, hidden)).astype(np.float32),
                   rng.normal(0, 0.1, (hidden, classes)).astype(np.float32), prior.astype(np.float32))

    def neighbours(self, groups: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Classes around the places ``at``: a column per window place, the place itself left out."""
        reach, none = len(self.inputs) // 2, self.inputs.shape[1] - 1
        padded = np.concatenate([np.full(reach, none), groups, np.full(reach, none)])
        steps = [s for s in range(2 * reach + 1) if s != reach]
        return padded[at[:, None] + np.array(steps)]

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and log-probabilities of the classes."""
        hidden = self.inputs[0][around[:, 0]]
        for place in range(1, len(self.inputs)):
            hidden = hidden + self.inputs[place][around[:, place]]
        hidden = np.tanh(hidden)
        z = hidden @ self.outputs + self.bias
        z -= z.max(axis=1, keepdims=True)
        return hidden, z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def learn(self, around: np.ndarray, truth: np.ndarray, rate: float) -> None:
        """One gradient step on a batch of masked places."""
        hidden, logp = self.forward(around)
        error = np.exp(logp)
        error[np.arange(len(truth)), truth] -= 1
        error *= rate / len(truth)
        back = (error @ self.outputs.T) * (1 - hidden ** 2)
        self.outputs -= hidden.T @ error
        self.bias -= error.sum(axis=0)
        for place in range(len(self.inputs)):
            np.subtract.at(self.inputs[place], around[:, place], back)

    def score(self, bins: np.ndarray, block: int = 8192) -> float:
        """Sum over all tokens of the log-probability given both sides."""
        groups = self.group[bins]
        total = float(self.within[bins].sum(dtype=np.float64))
        for start in range(0, len(bins), block):
            at = np.arange(start, min(start + block, len(bins)))
            _, logp = self.forward(self.neighbours(groups, at))
            total += float(logp[np.arange(len(at)), groups[at]].sum(dtype=np.float64))
        return total

    def weights(self) -> np.ndarray:
        return np.concatenate([self.inputs.ravel(), self.outputs.ravel(), self.bias])

    def with_weights(self, flat: np.ndarray) -> WindowNetwork:
        a, b = self.inputs.size, self.inputs.size + self.outputs.size
        flat = flat.astype(np.float32)
        return WindowNetwork(self.group, self.within, flat[:a].reshape(self.inputs.shape),
                             flat[a:b].reshape(self.outputs.shape), flat[b:].copy())


def count_words(docs: DataFrame, size: int) -> np.ndarray:
    """Occurrences of every token over all texts (column ``text``, binary)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            for text in batch["text"]:
                sums += np.bincount(tokens(text, size), minlength=size)
        bins = np.flatnonzero(sums)
        yield pd.DataFrame({"bin": bins, "n": sums[bins]})

    out = np.zeros(size)
    for b, n in docs.mapInPandas(count, "bin long, n long").groupBy("bin").agg(F.sum("n")).collect():
        out[b] = n
    return out


def train_round(docs: DataFrame, network: WindowNetwork, mask: int, rate: float, batch: int = 256,
                seed: int = 5) -> WindowNetwork:
    """Train on every text of ``docs``, each task from the same start, and average by masked places.

    One place in ``mask`` is masked in every text, each on its own, so with 1
    every token is predicted once.  The driver receives one
    row per weight, whatever the number of tasks.
    """
    size = len(network.group)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, rng, seen = network.with_weights(network.weights()), np.random.default_rng(seed), 0
        around, truth, waiting = [], [], 0
        for part in batches:
            for text in part["text"]:
                groups = own.group[tokens(text, size)]
                at = np.arange(rng.integers(mask), len(groups), mask)
                around.append(own.neighbours(groups, at))
                truth.append(groups[at])
                waiting += len(at)
                if waiting >= 20 * batch:
                    seen += _learn_all(own, around, truth, rate, batch, rng)
                    around, truth, waiting = [], [], 0
        seen += _learn_all(own, around, truth, rate, batch, rng)
        if seen:
            flat = own.weights().astype(np.float64)
            yield pd.DataFrame({"slot": np.arange(len(flat)), "sum": flat * seen, "n": seen})

    summed = docs.mapInPandas(train, "slot long, sum double, n long").groupBy("slot").agg(
        (F.sum("sum") / F.sum("n")).alias("weight")).collect()
    if not summed:
        return network
    flat = np.zeros(len(summed))
    for slot, weight in summed:
        flat[slot] = weight
    return network.with_weights(flat)


def _learn_all(network: WindowNetwork, around: list, truth: list, rate: float, batch: int,
               rng: np.random.Generator) -> int:
    if not around:
        return 0
    x, y = np.concatenate(around), np.concatenate(truth)
    order = rng.permutation(len(y))
    for start in range(0, len(y), batch):
        rows = order[start:start + batch]
        network.learn(x[rows], y[rows], rate)
    return len(y)


def fit_network(docs: DataFrame, text_col: str = "text", size: int = 1 << 16, rounds: int = 2, mask: int = 1,
                rate: float = 0.5) -> WindowNetwork:
    """Count words and train the network over all texts.

    ``size``, the number of hash bins for words, must exceed the 128 classes.
    Each round trains on its own share of the texts, dealt by hash, so every
    token of every text is predicted once.
    """
    prepare_workers(docs.sparkSession)
    text = docs.select(F.col(text_col).cast("binary").alias("text"))
    network = WindowNetwork.fresh(count_words(text, size))
    for r in range(rounds):
        share = text.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == r)
        network = train_round(share, network, mask, rate)
    return network


def pseudo_likelihood(text: str, network: WindowNetwork) -> Column:
    """Struct of ``n_tokens`` and ``log_likelihood`` of the text column named ``text``.

    Every token of the whole text is predicted from its neighbours on both
    sides.  Null and empty texts have no tokens and a sum of 0.
    """
    size = len(network.group)

    @F.pandas_udf("struct<n_tokens:long,log_likelihood:double>")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [tokens(t, size) for t in texts]
        return pd.DataFrame({"n_tokens": pd.Series([len(b) for b in found], dtype="int64"),
                             "log_likelihood": pd.Series([network.score(b) for b in found], dtype="float64")})

    return score(F.col(text).cast("binary"))
