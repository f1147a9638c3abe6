"""Toxicity scores by a support vector machine over gapped character subsequences."""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.common import prepare_workers

SPAN = 7       # letters that a subsequence may reach over
LETTERS = 4    # letters in a subsequence
DECAY = 0.7    # weight lost per letter skipped
LONGEST = 22   # longer words are cut into overlapping pieces
BITS = 20      # of a subsequence's hash
SIZE = 1 << BITS

_SPELLED = re.compile(r"(?<!\w)(?:\w[\W_]{1,3}){3,}\w(?!\w)")
_INNER = re.compile(r"[\W_]+")

#: Steps from a subsequence's first letter to the others, and the weight of each shape.
_SHAPES = list(combinations(range(1, SPAN), LETTERS - 1))
_DECAYS = np.array([DECAY ** (shape[-1] - (LETTERS - 1)) for shape in _SHAPES], np.float32)


def _weight_table() -> np.ndarray:
    """Weight of each shape at each start for every word length, scaled so that the squares sum to 1."""
    ends = np.array([shape[-1] for shape in _SHAPES])[None, :, None] + np.arange(LONGEST)
    inside = ends < np.arange(LONGEST + 1)[:, None, None]
    table = np.where(inside, _DECAYS[None, :, None], 0)
    return (table / np.maximum(np.sqrt((table ** 2).sum(axis=(1, 2), keepdims=True)), 1e-6)).astype(np.float32)


_TABLE = _weight_table()


def sentence_words(sentence: str) -> set[str]:
    """Distinct words of a sentence, lower-cased, also those spelled out with signs between the letters."""
    text = sentence.lower()
    words = set(text.split())
    words.update(_INNER.sub("", m) for m in _SPELLED.findall(text))
    return words


def pieces(word: str) -> list[str]:
    """A word's letters and digits with both ends marked, cut where it is long."""
    bare = f"^{_INNER.sub('', word)}$"
    if len(bare) <= LONGEST:
        return [bare]
    return [bare[i:i + LONGEST] for i in range(0, len(bare) - LONGEST // 2, LONGEST // 2)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subsequences of each word and their weights, scaled so that a word's kernel with itself is 1."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = max(int(lengths.max()) - LETTERS + 1, 1)
    letters = np.array(words, dtype=f"U{starts + SPAN}").view(np.uint32).reshape(len(words), -1)
    first, *rest = (letters * np.uint32(pow(0x01000193, LETTERS - k, 1 << 32)) for k in range(LETTERS))
    ids = np.empty((len(words), len(_SHAPES), starts), np.uint32)
    for k, shape in enumerate(_SHAPES):
        ids[:, k] = first[:, :starts]
        for part, step in zip(rest, shape, strict=True):
            ids[:, k] += part[:, step:step + starts]
    ids ^= ids >> np.uint32(15)
    ids *= np.uint32(0x9E3779B1)
    ids >>= np.uint32(32 - BITS)
    return ids.reshape(len(words), -1), _TABLE[lengths][:, :, :starts].reshape(len(words), -1)


def kernel(words: list[str], landmarks: list[str], block: int = 2000) -> np.ndarray:
    """Subsequence kernel between words and landmarks."""
    ids, weights = subsequences(landmarks)
    known, place = np.unique(ids, return_inverse=True)
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    np.add.at(table, (place.reshape(ids.shape), np.arange(len(landmarks))[:, None]), weights)
    row = np.full(SIZE, len(known))
    row[known] = np.arange(len(known))
    out = np.empty((len(words), len(landmarks)), np.float32)
    for at in range(0, len(words), block):
        i, w = subsequences(words[at:at + block])
        hit = row[i]
        for n in range(len(i)):
            some = np.flatnonzero((hit[n] < len(known)) & (w[n] > 0))
            out[at + n] = w[n, some] @ table[hit[n, some]]
    return out


@dataclass
class ToxicityModel:
    """Weight of each hashed subsequence, and the logistic curve from margin to score.

    The machine's decision is a weighted sum of kernels with the landmarks.
    Each kernel is a sum over subsequences, so the landmarks fold into one
    weight per subsequence and a word costs the same for any number of them.
    """

    weights: np.ndarray
    bias: float
    slope: float
    shift: float
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        used = np.flatnonzero(self.weights)
        return {"used": used, "of": self.weights[used], "rest": (self.bias, self.slope, self.shift)}

    def __setstate__(self, state: dict) -> None:
        self.weights = np.zeros(SIZE, np.float32)
        self.weights[state["used"]] = state["of"]
        self.bias, self.slope, self.shift = state["rest"]
        self.known = {}

    def margins(self, words: list[str]) -> np.ndarray:
        """Decision value of each word, the largest of its pieces."""
        cut = [pieces(w) for w in words]
        owner = np.repeat(np.arange(len(words)), [len(c) for c in cut])
        flat = [p for c in cut for p in c]
        out = np.full(len(words), -np.inf, np.float32)
        order = np.argsort([len(p) for p in flat], kind="stable")
        for at in range(0, len(flat), 2000):
            rows = order[at:at + 2000]
            ids, weight = subsequences([flat[r] for r in rows])
            np.maximum.at(out, owner[rows], (self.weights[ids] * weight).sum(axis=1) + self.bias)
        return out

    def score(self, texts: list[str | None], limit: int = 400_000) -> np.ndarray:
        """Score of each text from its most toxic word; a text without words scores as an unremarkable one."""
        found = [sentence_words(t) if t else set() for t in texts]
        if len(self.known) > limit:
            self.known.clear()
        new = list(set().union(*found).difference(self.known))
        self.known.update(zip(new, self.margins(new).tolist(), strict=True))
        most = np.array([max(map(self.known.__getitem__, w), default=-1.0) for w in found])
        return 1 / (1 + np.exp(-np.clip(self.slope * most + self.shift, -30, 30)))


def _stems(word: str) -> tuple[str, ...]:
    whole = f"^{_INNER.sub('', word)}$"
    return whole[:5], whole[:6], whole[:8], whole


def _suspects(bags: list[set[str]], toxic: np.ndarray, known_clean: set[str],
              most: int = 4, share: float = 0.08) -> Counter:
    """How many toxic texts have each word as one of the ``most`` that tell them best from clean ones.

    A word is judged by its beginnings, so toxic words of one stem count
    together.  Its log-likelihood ratio must reach ``share`` of the highest,
    which a word that only a few copies of one text use does not.  Words that
    clean texts use are none.
    """
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for bag in (b for b, t in zip(bags, toxic, strict=True) if t):
        seen[True].update({s for w in bag for s in _stems(w)})
    frequent = {s for s, n in seen[True].items() if n >= 3}
    for bag in (b for b, t in zip(bags, toxic, strict=True) if not t):
        seen[False].update(frequent.intersection(s for w in bag for s in _stems(w)))
    clean, bad = max((~toxic).sum(), 1), max(toxic.sum(), 1)
    strength = {s: n * math.log((n + 0.5) / bad * clean / (seen[False][s] + 0.5))
                for s in frequent if (n := seen[True][s])}
    least = max(12.0, share * max(strength.values(), default=0.0))
    out: Counter = Counter()
    for bag in (b for b, t in zip(bags, toxic, strict=True) if t):
        ranked = sorted(((max(strength.get(s, 0.0) for s in _stems(w)), w)
                         for w in bag - known_clean), reverse=True)
        out.update(w for power, w in ranked[:most] if power >= least)
    return out


def _machine(x: np.ndarray, sign: np.ndarray, weight: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the violating rows."""
    w = np.zeros(x.shape[1])
    active = np.ones(len(x), bool)
    for _ in range(steps):
        a, c = x[active], weight[active]
        now = np.linalg.solve(ridge * np.eye(x.shape[1]) + (a * c[:, None]).T @ a, a.T @ (c * sign[active]))
        w = (w + now) / 2 if _ else now
        violating = sign * (x @ w) < 1
        if (violating == active).all():
            break
        active = violating
    return w


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Slope and shift of the logistic curve from ``x`` to the chance of ``y``."""
    design, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        pull = design.T @ (y - p) - 1e-2 * w
        w += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), pull)
    return float(w[0]), float(w[1])


def _with_inserted(words: list[str], rng: np.random.Generator) -> list[str]:
    """The words with one stray letter each, so that disguised insults stay on the toxic side."""
    places = [(w, int(rng.integers(1, max(len(w), 2)))) for w in words]
    return [w[:k] + chr(97 + int(rng.integers(26))) + w[k:] for w, k in places]


def _fit_machine(bad: list[str], times: np.ndarray, good: list[str], marks: list[str]) -> ToxicityModel:
    """Machine between bad words, met so many ``times``, and good ones, in the space that the landmarks span."""
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(np.float64))
    usable = values > 1e-3
    root = vectors[:, usable] / np.sqrt(values[usable])
    x = np.column_stack([kernel(bad + good, marks) @ root, np.ones(len(bad) + len(good))])
    sign = np.where(np.arange(len(x)) < len(bad), 1.0, -1.0)
    weight = np.concatenate([np.sqrt(times) * max(len(good) / np.sqrt(times).sum(), 1.0), np.full(len(good), 2.0)])
    w = _machine(x, sign, weight)
    ids, weights = subsequences(marks)
    folded = np.zeros(SIZE)
    np.add.at(folded, ids, weights * (root @ w[:-1])[:, None])
    return ToxicityModel(folded.astype(np.float32), float(w[-1]), 1.0, 0.0)


def train(sentences: list[tuple[str, bool]], landmarks: int = 300, rounds: int = 3, negatives: int = 8000,
          seed: int = 11) -> ToxicityModel:
    """Learn from labelled texts which words make them toxic.

    A toxic text has some toxic word, a clean one none.  Starts from the words
    that tell both kinds apart best, then alternates: fit the machine on the
    kernels with the landmarks, add each toxic text's strongest word and take
    the clean words nearest to them anew.
    """
    rng = np.random.default_rng(seed)
    bags = [sentence_words(t) for t, _ in sentences]
    toxic = np.array([bad for _, bad in sentences], bool)
    innocent = sorted(set().union(*(b for b, bad in zip(bags, toxic, strict=True) if not bad)))
    known_clean = set(innocent)
    guilty = [b - known_clean for b, bad in zip(bags, toxic, strict=True) if bad]
    suspects = first = _suspects(bags, toxic, known_clean)
    if not suspects or not innocent:
        return ToxicityModel(np.zeros(SIZE, np.float32), -1.0, 1.0, -1.5)
    words = sorted(set().union(*bags))
    hard = list(rng.permutation(innocent)[:negatives])
    for turn in range(rounds):
        common = [w for w, _ in sorted(suspects.items(), key=lambda x: (-x[1], x[0]))]
        bad = [pieces(w)[0] for w in common + _with_inserted(common, rng)]
        times = np.array([suspects[w] for w in common] * 2, float)
        good = [p for w in hard for p in pieces(w)]
        marks = sorted({*bad[:min(len(common), landmarks * 2 // 3)],
                        *map(str, (good if turn else rng.permutation(good))[:landmarks // 3])})
        model = _fit_machine(bad, times, good, marks)
        margin = dict(zip(words, model.margins(words).tolist(), strict=True))
        near = sorted(innocent, key=lambda w: -margin[w])[:negatives // 2]
        hard = near + list(rng.permutation(innocent)[:negatives // 2])
        best = [max(b, key=lambda w: (margin[w], w), default=None) for b in guilty]
        suspects = first + Counter(b for b in best if b and margin[b] > 0)
    most = np.array([max(map(margin.__getitem__, b), default=-1.0) for b in bags])
    slope, shift = _logistic(most, toxic.astype(float))
    model.slope, model.shift = slope, shift
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", clean: int = 2500, toxic: int = 1000) -> ToxicityModel:
    """Train on at most ``clean`` and ``toxic`` labelled documents, those whose ids hash lowest.

    One task trains on this bounded sample, so the driver holds no texts.
    """
    prepare_workers(docs.sparkSession)
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("bad"))
    order = [F.xxhash64("id"), "id"]
    chosen = known.where("bad").orderBy(*order).limit(toxic).union(known.where("NOT bad").orderBy(*order).limit(clean))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "id").select("id", "text", "bad"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = sorted(row for batch in batches for row in batch.itertuples(index=False, name=None))
        yield pd.DataFrame({"model": [pickle.dumps(train([(text, bool(bad)) for _, text, bad in sample]))]})

    found = rows.repartition(1).mapInPandas(fit, "model binary").first()
    return pickle.loads(bytes(found[0])) if found else train([])


def toxicity(text: str, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of the whole text column named ``text``; null and empty texts score low."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(list(texts)), dtype="float64")

    return score(F.col(text))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.7) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns."""
    prepare_workers(docs.sparkSession)
    return docs.where(toxicity(text_col, model) < limit)
