"""Training-data operators against brute force, the tokenizer library and hand-made rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from framewise.llm import (bpe_codec, importance_resampling, lattice_dedup, line_templates, masked_lm, packing,
                           quality_rules, simhash_dedup, token_counts, toxicity)
from framewise.llm.common import prepare_workers, written
from framewise.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i * 7919 % 5003}" for i in range(30_000))
# Made up for these tests: white space, accents, special strings and repeats in odd places.
TEXTS = [None, "", "  \n\t", "one", "Two words", "a b c d e f a b c d e x", "Été naïve  ΟΔΟΣ it's 42!\r\n",
         "x<|endoftext|>y <|startoftext|>", "same line here\nsame line here\n\nother", "aaa aaaaaa \U0001f600 é", LONG]
SCHEMA = "doc_id long, text string, kept string, id int, pos int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, each twice under different ids, with columns named like the operators' own."""
    rows = [(i, t, "k", 1, 2) for i, t in enumerate(TEXTS + TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_match_the_library(docs, empty, vocabulary_file):
    from tokenizers import Tokenizer

    prepare_workers(docs.sparkSession)
    library = Tokenizer.from_file(vocabulary_file)
    with open(vocabulary_file, encoding="utf-8") as f:
        content = f.read()
    both = docs.select("doc_id", "text", token_counts.count_tokens("text", content).alias("n"),
                       bpe_codec.encode("text", content).alias("ids"))
    out = both.select("*", bpe_codec.decode(F.col("ids"), content).alias("back")).collect()
    assert len(out) == 2 * len(TEXTS)
    for r in out:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.n) == (want, len(want))
        assert r.back == library.decode(want, skip_special_tokens=False)
    assert empty.select(token_counts.count_tokens("text", content)).count() == 0
    trip = docs.select("doc_id", bpe_codec.round_trip("text", content).alias("r")).select("doc_id", "r.*")
    assert trip._jdf.queryExecution().executedPlan().toString().count("both(text") == 1
    assert {r.doc_id: (r.ids, r.text) for r in trip.collect()} == {r.doc_id: (r.ids, r.back) for r in out}


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, empty):
    found = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    prints = {i: brute_fingerprint(t) for i, t in enumerate(TEXTS + TEXTS)}
    for i, r in found.items():
        assert r.fingerprint % (1 << 64) == prints[i]
        assert r.component_id == min(j for j, p in prints.items() if (p ^ prints[i]).bit_count() <= 2)
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found.values()})
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_with_a_shared_id_are_judged_by_text(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "green", "blue"))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (3, f"other {two[::-1]}")]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted({rows[0], rows[2], rows[3], rows[5]})


def test_close_fingerprints_miss_no_pair(spark):
    rng = np.random.default_rng(0)
    base = [int(x) for x in rng.integers(1 << 63, size=20)]
    values = sorted({b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(63, size=(10, 2))})
    got = simhash_dedup.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"))
    want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}
    assert {tuple(r) for r in got.collect()} == want


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()))
    assert {n: c for n, c in found.items() if n != c} == (
        {n: 0 for n in range(1, 41)} | {n: 100 for n in range(101, 140)})


def test_near_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 64))
    vectors = [(c + rng.normal(size=64) * 0.08).tolist() for c in centres for _ in range(8)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(500 + i, vectors[0], 0) for i in range(3)]
    odd = [(900, None, 0), (901, [0.0] * 64, 0), (902, [float("nan")] * 64, 0), (903, vectors[0], None),
           (904, [None] * 64, 0), (905, [float("inf")] * 64, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in lattice_dedup.near_duplicate_vectors(table).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    assert [found[r[0]].n_links for r in rows] == (linked.sum(axis=1) - 1).tolist()
    assert all((found[r[0]].n_links, found[r[0]].component_id, found[r[0]].kept) == (0, r[0], True) for r in odd)


def test_text_statistics_against_a_plain_count(docs):
    found = docs.select("text", quality_rules.text_statistics("text").alias("s")).collect()
    for text, s in found:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (s.n_words, s.word_chars, s.n_repeat_words, s.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_learned_rules_tell_bad_texts_apart(spark):
    clean = "plain words follow each other in this quiet text number"
    rows = [(i, f"{clean} {i}" if i % 3 else f"{clean} {i}".replace(" ", "### "), int(i % 3 > 0)) for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.fit_rules(table, table.select("doc_id", "quality"))
    kept = quality_rules.drop_low_quality(table, rules)
    assert rules.rules and {r.doc_id for r in kept.collect()} == {r[0] for r in rows if r[2]}
    none = quality_rules.fit_rules(table, table.where("false"))
    assert none.rules == () and quality_rules.drop_low_quality(table, none).count() == 150


def test_toxicity_finds_disguised_insults(spark):
    # Made up for this test: neutral words, and mild insults as the toxic ones.
    rng = np.random.default_rng(4)
    syllables = ["ta", "ri", "mo", "ne", "sul", "ka", "ve", "lor", "pi", "dan"]
    word = lambda: "".join(rng.choice(syllables, 3))
    texts = [(" ".join(word() for _ in range(12)), False) for _ in range(240)]
    texts = [(f"{t} {rng.choice(['idiot', 'clown'])}", True) if i % 4 == 0 else (t, b) for i, (t, b) in enumerate(texts)]
    model = toxicity.train(texts)
    bad, spaced, gapped, good, blank = model.score(
        ["you idiot tari", "an i-d-i-o-t mone", "what a cl0own", "tarimo nesulka", ""])
    assert min(bad, spaced) > 0.7 and gapped > good and max(good, blank) < 0.3
    assert toxicity.train([]).score([None])[0] < 0.5


def test_recurring_lines_keep_their_first_document(spark, docs, empty):
    passage = "a passage of many words that was copied into every page about " + "the very same subject " * 3
    rows = [(1, f"{passage}Ann\nown first line of text", 7), (2, f"start\n{passage}Bob\nown second text", 7),
            (3, "short one\nno match in here at all", 7), (4, "short one", 7), (5, None, 7), (None, passage, 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, gone int")
    out = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table).collect()}
    assert out == {i: t for i, t, _ in rows} | {2: "start\nown second text"}
    assert line_templates.drop_recurring_lines(docs).count() == docs.count()
    assert line_templates.drop_recurring_lines(empty).columns == empty.columns


def kept_lines(spark, texts, **settings):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_templates.drop_recurring_lines(table, **settings).orderBy("doc_id").collect()]


def test_recurring_lines_vary_in_any_place(spark):
    line = "welcome to the page of {} who writes about travel and food from {} every single week"
    texts = [line.format("Ann", "Rome"), line.format("Bob", "Oslo"), "you can reach Ann here", "you can reach Bob here"]
    assert kept_lines(spark, texts) == [texts[0], "", texts[2], ""]


def test_lines_are_compared_with_all_that_they_may_be_like(spark):
    # The last two are alike; the first agrees with both in the same places, but is like neither.
    texts = [f"a b c d e f g h i {end} m" for end in ("j k l", "X Y Z", "X Y W")]
    rng = random.Random(5)
    texts += [" ".join(["one", "more", "line", *(rng.choice("pq") for _ in range(10))]) for _ in range(40)]

    def like_earlier(i, among):
        return any(sum(a != b for a, b in zip(texts[i].split(), texts[j].split())) <= 2 for j in among if j < i)

    templates = [i for i in range(len(texts)) if not like_earlier(i, range(i))]
    gone = {i for i in range(len(texts)) if like_earlier(i, templates)}
    assert 2 in gone and kept_lines(spark, texts) == ["" if i in gone else t for i, t in enumerate(texts)]


def test_lines_with_text_of_their_own_stay(spark):
    shared, own = " ".join(f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"), "this ending is in no other document at all"
    texts = [f"{shared} {own}", f"{shared} {own[::-1]}", "1 2 3 4 5 6", "7 8 9 10 11 12"]
    assert kept_lines(spark, texts) == texts
    # Each line differs from the one before in two places, the last from the first in four: the last one stays.
    chain = ["a b c d e f g h i j", "a b c X Y f g h i j", "a b c X Y Z W h i j"]
    assert kept_lines(spark, chain) == [chain[0], "", chain[2]]


def test_many_similar_lines_take_as_many_passes_as_few(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(line_templates, "written", lambda df, name: passes.append(name) or written(df, name))
    for similar in (2, 50):
        lines = [f"this log line names worker {'x' * (i + 1)} and nothing else at all" for i in range(similar + 1)]
        own = "\n".join(lines[1:])
        assert kept_lines(spark, [own, lines[0], own, "another text"]) == [own, "", "", "another text"]
    assert passes[:len(passes) // 2] == passes[len(passes) // 2:]


def test_rows_that_share_an_id_lose_only_lines_of_their_own(spark):
    copied = "a line of text that two documents have"
    rows = [(1, copied), (2, f"{copied}\nmine"), (2, "first line that nobody else has here\nother")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in line_templates.drop_recurring_lines(table).collect()) == sorted(
        [copied, "mine", rows[2][1]])


def test_words_end_only_at_ascii_white_space(spark):
    from framewise.llm.expressions import words_of

    texts = ["a b \x85", "a b \u2029", "a b \u2028", " a b\n", "\na b \r\n", "a \n b"]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = table.select("i", words_of(F.col("t")).alias("w"))
    assert {r.i: r.w for r in got.collect()} == {i: WORD.findall(t) for i, t in enumerate(texts)}


def test_short_lines_go_when_many_documents_have_them(spark):
    texts = [f"All rights reserved.\n\n{'Yes.' if i < 3 else 'No'}" for i in range(12)]
    assert kept_lines(spark, texts, often=10) == [texts[0], "\nYes.", "\nYes.", "\nNo"] + ["\nNo"] * 8


def test_boundaries_have_least_padding():
    from itertools import combinations

    rng = np.random.default_rng(1)
    lengths = sorted(rng.choice(200, 9, replace=False).tolist())
    counts = rng.integers(1, 50, 9).tolist()
    totals = [a * b for a, b in zip(lengths, counts, strict=True)]

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts, strict=True))

    best = min(padding((*c, lengths[-1])) for c in combinations(lengths[:-1], 2))
    assert padding(packing.best_boundaries(lengths, counts, totals, 3)) == best


def test_batches_hold_their_budget(spark, empty):
    rows = [(i % 900, i * 37 % 400) for i in range(1000)] + [(5000, None), (5001, 90_000)]
    table = spark.createDataFrame(rows, "doc_id long, length int")
    out = packing.pack(table, F.col("length"), buckets=4, budget=4000, chunk=100).collect()
    assert len(out) == len(rows) == len({(r.bucket, r.batch, r.slot) for r in out})
    batches = Counter((r.bucket, r.batch, r.padded_length) for r in out)
    assert all(n == 1 or n * size <= 4000 for (_, _, size), n in batches.items())
    for bucket in {b for b, _, _ in batches}:
        sizes = sorted(((batch, n) for (b, batch, _), n in batches.items() if b == bucket))
        assert len({n for _, n in sizes[:-1]}) <= 1 and [b for b, _ in sizes] == list(range(len(sizes)))
    assert packing.pack(empty, F.length("text")).count() == 0


def test_resampling_prefers_target_texts(spark, docs):
    rows = [(i, ("good calm words " if i % 2 else "bad#%d loud!! " % i) * 20, i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    out = importance_resampling.resample(table, table.select("doc_id", "quality")).collect()
    kept = [r.doc_id for r in out if r.kept]
    assert len(out) == 200 and len(kept) == 100 and sum(i % 2 for i in kept) >= 98
    none = importance_resampling.resample(docs, table.where("false").select("doc_id", "quality"))
    assert none.where("log_weight = 0 AND kept").count() == docs.count()


def test_rank_value_without_sorting(spark):
    values = [float(i * i % 977) for i in range(3000)] + [5.0] * 500
    table = spark.createDataFrame([(v,) for v in values], "x double")
    for rank in (1, 700, 3500):
        assert importance_resampling.largest_from(table, "x", rank, bins=8, few=10) == sorted(values)[-rank]


def test_language_model_prefers_the_learned_order(spark, docs, empty):
    rows = [("the cat sat on the mat and the dog ran to the door " * 8 + str(i),) for i in range(4000)]
    network = masked_lm.fit_network(spark.createDataFrame(rows, "text string").coalesce(1), size=512, mask=2)
    score = lambda t: network.score(masked_lm.tokens(t, 512))
    assert score(b"the cat sat on the mat and the dog ran") > score(b"cat the on sat mat the the and ran dog") + 5
    out = docs.select("text", masked_lm.pseudo_likelihood("text", network).alias("s")).collect()
    assert all((s.n_tokens, s.log_likelihood == 0) == (len(WORD.findall(t or "")), not WORD.search(t or ""))
               for t, s in out)
    assert np.isfinite([s.log_likelihood for _, s in out]).all()
    assert masked_lm.fit_network(empty, size=256).score(np.array([1, 2])) < 0
