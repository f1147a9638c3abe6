"""Tell the language of texts by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.common import prepare_workers

#: Bytes that the network reads in one go.  Each stretch starts afresh, so very
#: long texts take no more memory than short ones, and many stretches run at once.
STRETCH = 64
UNKNOWN = "und"


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut whole texts into stretches: the bytes (stretch x place), each
    stretch's text, and how many of its places are real, the rest being filler."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = -(-sizes // STRETCH)
    joined = b"".join(t.ljust(int(n) * STRETCH, b"\0") for t, n in zip(texts, counts, strict=True))
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    left = sizes[owner] - (np.arange(len(owner)) - first) * STRETCH
    return np.frombuffer(joined, np.uint8).reshape(-1, STRETCH), owner, np.minimum(left, STRETCH)


@dataclass
class ByteNetwork:
    """Gives every byte a probability for each language from what stands on both its sides.

    One layer reads forwards and one backwards.  At each byte a layer's gate
    decides, value by value, how much of its memory to keep and how much to
    replace.  ``bytes_`` has a small vector per direction and byte, ``gates``
    the weights from memory, byte vector and a constant 1 to gate and new
    memory, ``out`` those from both memories and 1 to the languages.
    """

    languages: list[str]
    bytes_: np.ndarray
    gates: np.ndarray
    out: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], hidden: int = 12, width: int = 6, seed: int = 1) -> ByteNetwork:
        rng = np.random.default_rng(seed)

        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        gates = draw(2, 2 * hidden, hidden + width + 1, scale=0.3)
        gates[:, :hidden, -1] = 1  # start out remembering
        return cls(languages, draw(2, width, 256, scale=1.0), gates, draw(len(languages), 2 * hidden + 1, scale=0.1))

    def read(self, places: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Memory of both layers after each byte (place x values x stretch), and 1 as the last value.

        ``places`` has a row per place and a column per stretch.  ``trace``
        receives what training needs, in the order of the steps.
        """
        steps, many = places.shape
        hidden, width = self.gates.shape[1] // 2, self.bytes_.shape[1]
        memory = np.ones((steps, 2 * hidden + 1, many), np.float32)
        absolute = np.empty((2 * hidden, many), np.float32)
        for way, order in enumerate((range(steps), range(steps - 1, -1, -1))):
            state = np.ones((hidden + width + 1, many), np.float32)
            state[:hidden] = 0
            for t in order:
                np.take(self.bytes_[way], places[t], axis=1, out=state[hidden:-1], mode="clip")
                # x / (1 + |x|) bends like tanh at a fraction of the cost.
                bent = self.gates[way] @ state
                np.abs(bent, out=absolute)
                absolute += 1
                bent /= absolute
                if trace is not None:
                    trace.append((way, t, state.copy(), bent.copy()))
                keep, new, held = bent[:hidden], bent[hidden:], state[:hidden]
                keep *= 0.5
                keep += 0.5
                held -= new
                held *= keep
                held += new
                memory[t, way * hidden:(way + 1) * hidden] = held
        return memory

    def label(self, memory: np.ndarray) -> np.ndarray:
        """Probability of each language at each place (place x language x stretch)."""
        p = np.matmul(self.out, memory)
        p -= p.max(axis=1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(axis=1, keepdims=True)
        return p

    def gradients(self, places: np.ndarray, real: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss over all real places, carried back through every step."""
        trace: list = []
        memory = self.read(places, trace)
        error = self.label(memory)
        error[:, truth, np.arange(len(truth))] -= 1
        error *= (np.arange(len(places))[:, None] < real)[:, None, :] / real.sum()
        d_bytes, d_gates = np.zeros_like(self.bytes_), np.zeros_like(self.gates)
        d_out = np.einsum("tlb,tmb->lm", error, memory, optimize=True)
        d_memory = np.matmul(self.out.T, error)
        hidden = self.gates.shape[1] // 2
        back, last = None, None
        for way, t, state, bent in reversed(trace):
            if way != last:
                back, last = np.zeros((hidden, places.shape[1]), np.float32), way
            back += d_memory[t, way * hidden:(way + 1) * hidden]
            keep, new = 0.5 + 0.5 * bent[:hidden], bent[hidden:]
            slope = np.concatenate([0.5 * back * (state[:hidden] - new), back * (1 - keep)])
            slope *= (1 - np.abs(bent)) ** 2
            d_gates[way] += slope @ state.T
            d_state = self.gates[way].T @ slope
            for row, values in zip(d_bytes[way], d_state[hidden:-1], strict=True):
                row += np.bincount(places[t], values, 256).astype(np.float32)
            back = back * keep + d_state[:hidden]
        return [d_bytes, d_gates, d_out]

    def train(self, rows: np.ndarray, real: np.ndarray, truth: np.ndarray, rounds: int, batch: int = 256,
              rate: float = 0.02, seed: int = 2) -> None:
        """Adam on batches of stretches, with a falling rate."""
        rng = np.random.default_rng(seed)
        weights = [self.bytes_, self.gates, self.out]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        starts = [(r, s) for r in range(rounds) for s in range(0, len(rows), batch)]
        order = np.arange(len(rows))
        for step, (_, start) in enumerate(starts, 1):
            if start == 0:
                order = rng.permutation(len(rows))
            at = order[start:start + batch]
            slopes = self.gradients(np.ascontiguousarray(rows[at].T), real[at], truth[at])
            now = rate * (1 - (step - 1) / len(starts))
            for w, m, q, slope in zip(weights, mean, square, slopes, strict=True):
                m += 0.1 * (slope - m)
                q += 0.01 * (slope ** 2 - q)
                w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(q / (1 - 0.99 ** step)) + 1e-8)

    def pool(self, texts: list[bytes], block: int = 2048) -> np.ndarray:
        """Mean over all bytes of each text of the language probabilities (text x language)."""
        rows, owner, real = stretches(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(rows), block):
            part = slice(start, start + block)
            p = self.label(self.read(np.ascontiguousarray(rows[part].T)))
            short = np.flatnonzero(real[part] < STRETCH)
            p[:, :, short] *= (np.arange(STRETCH)[:, None] < real[part][short])[:, None, :]
            np.add.at(sums, owner[part], p.sum(axis=0).T)
        return sums / np.maximum(np.fromiter(map(len, texts), np.int64, len(texts)), 1)[:, None]


def draw_stretches(labelled: DataFrame, text_col: str, lang_col: str, key_col: str, texts: int,
                   per_text: int, languages: int) -> DataFrame:
    """Stretches to learn from: ``lang``, ``bytes`` and ``real``.

    About ``texts`` texts of each language, chosen by a hash of the key, give up to
    ``per_text`` stretches each, spread evenly over the whole text.  Only the
    ``languages`` commonest languages are learned.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"),
                           (F.pmod(F.xxhash64(F.col(key_col)), F.lit(1 << 20)) / (1 << 20)).alias("draw")
                           ).where("lang IS NOT NULL AND octet_length(text) > 0")
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    chosen = rows.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("count") < texts)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, owner, real = stretches(list(batch["text"]))
            ends = np.cumsum(np.bincount(owner, minlength=len(batch)))
            at = np.unique(np.concatenate([np.linspace(a, b - 1, per_text).astype(np.int64)
                                           for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True)]))
            yield pd.DataFrame({"lang": batch["lang"].to_numpy()[owner[at]],
                                "bytes": [r.tobytes() for r in rows[at]], "real": real[at]})

    # The hash keeps the number near its mean; the limit holds even if all keys are alike.
    return (chosen.select("lang", "text").limit(2 * texts * languages)
            .mapInPandas(cut, "lang string, bytes binary, real long"))


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
                  texts: int = 400, per_text: int = 12, languages: int = 100, rounds: int = 4) -> ByteNetwork:
    """Train the network on a bounded sample of the labelled texts.

    See ``draw_stretches`` for the sample: with the defaults at most some 4,800
    stretches of 64 bytes a language.  Rows without language or text teach
    nothing.  Without any labelled row the network knows no language.
    """
    prepare_workers(labelled.sparkSession)
    sample = draw_stretches(labelled, text_col, lang_col, key_col, texts, per_text, languages).toPandas()
    sample = sample.sort_values(["lang", "bytes"], kind="stable")
    names, truth = np.unique(sample["lang"].to_numpy(str), return_inverse=True)
    network = ByteNetwork.fresh(names.tolist())
    if len(names) > 1:
        rows = np.frombuffer(b"".join(sample["bytes"]), np.uint8).reshape(-1, STRETCH)
        network.train(rows, sample["real"].to_numpy(), truth, rounds)
    return network


def language(text: str, network: ByteNetwork) -> Column:
    """Struct of ``lang``, the likeliest language of the text column named ``text``, and its ``score``.

    Every byte of the whole text is labelled; the score is the mean
    probability over all of them.  Null texts and texts without a letter, and
    all texts if the network knows no language, are ``und`` with a score of 0.
    """

    @F.pandas_udf("struct<lang:string,score:double>")
    def tell(texts: pd.Series) -> pd.DataFrame:
        p = network.pool([t or b"" for t in texts])
        best = p.argmax(axis=1)
        # Later digits of single precision depend on a text's place in the batch.
        score = p.max(axis=1).round(6)
        return pd.DataFrame({"lang": np.array(network.languages, object)[best], "score": score})

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not network.languages:
        return none
    return F.when(F.col(text).rlike(r"\p{L}"), tell(F.col(text).cast("binary"))).otherwise(none)
