"""Language network: slopes, held-out accuracy and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from framewise.llm.language_id import STRETCH, ByteNetwork, fit_languages, language, stretches

# Made-up languages that share all letters and differ only in their syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "su"], "bb": ["ak", "ot", "im", "ner", "us"],
             "cc": ["kra", "sto", "mni", "re", "sun"]}


def _text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(1)
    rows = [(i, lang := rng.choice("abc") * 2, _text(rng, lang, 60)) for i in range(240)]
    rows += [(900, None, "ka to"), (901, "aa", None), (902, "bb", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    return fit_languages(docs, texts=100, per_text=6, rounds=12)


def test_held_out_texts_get_their_language(spark, network):
    rng = random.Random(2)
    rows = [(lang, _text(rng, lang, rng.randint(8, 80))) for lang in SYLLABLES for _ in range(50)]
    got = spark.createDataFrame(rows, "truth string, text string").select("truth", language("text", network).alias("l"))
    assert np.mean([r.truth == r.l.lang for r in got.collect()]) > 0.97


def test_texts_without_letters_and_very_long_ones(spark, network):
    rng = random.Random(3)
    long = _text(rng, "bb", 60_000)
    rows = [(0, None), (1, ""), (2, "12 34 !?"), (3, long), (4, long)]
    got = {r.id: r.l for r in spark.createDataFrame(rows, "id long, text string")
           .select("id", language("text", network).alias("l")).collect()}
    assert [tuple(got[i]) for i in range(3)] == [("und", 0.0)] * 3
    assert got[3] == got[4] and got[3].lang == "bb" and 0 < got[3].score <= 1


def test_no_labelled_text_teaches_no_language(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    untrained = fit_languages(empty)
    assert untrained.languages == []
    got = spark.createDataFrame([("ka to",)], "text string").select(language("text", untrained).alias("l"))
    assert tuple(got.first().l) == ("und", 0.0)


def test_whole_texts_are_cut_and_pooled_over_real_bytes_only():
    rng = np.random.default_rng(4)
    texts = [b"", b"x", bytes(rng.integers(1, 256, STRETCH).tolist()), bytes(rng.integers(1, 256, 150).tolist())]
    rows, owner, real = stretches(texts)
    assert owner.tolist() == [1, 2, 3, 3, 3] and real.tolist() == [1, 64, 64, 64, 22]
    again = [b"".join(r.tobytes()[:n] for r, n, o in zip(rows, real, owner, strict=True) if o == t) for t in range(4)]
    assert again == texts
    pooled = ByteNetwork.fresh(["a", "b", "c"]).pool(texts, block=2)
    assert np.allclose(pooled.sum(axis=1), [0, 1, 1, 1], atol=1e-5)


def test_slopes_equal_differences_of_the_loss():
    network = ByteNetwork.fresh(["a", "b"], hidden=3, width=2)
    rows, _, real = stretches([b"some bytes to read", b"and a few more of them" * 4])
    truth, places = np.array([0, 1, 1]), np.ascontiguousarray(rows.T)

    def loss() -> float:
        p = network.label(network.read(places))[:, truth, np.arange(3)]
        return -np.log(p)[np.arange(STRETCH)[:, None] < real].mean(dtype=np.float64)

    for weights, slopes in zip((network.bytes_, network.gates, network.out),
                               network.gradients(places, real, truth), strict=True):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        kept = weights[at]
        weights[at] = kept + 0.01
        up = loss()
        weights[at] = kept - 0.01
        down = loss()
        weights[at] = kept
        assert slopes[at] == pytest.approx((up - down) / 0.02, rel=0.02, abs=1e-5)
