"""Quality filter by a learned decision list over text statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.expressions import count_chars, let, words_of

WINDOW = 5

#: What rules may test: each is a share or a mean, so long and short texts compare.
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "exclaim_share": ("n_exclaims", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}


def measure(stats: Column, name: str) -> Column:
    """The value of one of ``MEASURES`` for a statistics struct."""
    part, whole = MEASURES[name]
    return stats[part] / F.greatest(stats[whole], F.lit(1))


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of five words that occur twice or more."""

    def covered(windows: Column) -> Column:
        tagged = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def starts(s: Column) -> Column:
            # Equal windows are neighbours after sorting.
            same = F.filter(s, lambda e, i: ((i > 0) & (F.get(s, i - 1)["w"] == e["w"]))
                            | F.coalesce(F.get(s, i + 1)["w"] == e["w"], F.lit(False)))
            return F.array_sort(F.transform(same, lambda e: e["i"]))

        def total(at: Column) -> Column:
            reach = F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW))))
            return F.aggregate(reach, F.lit(0), lambda s, x: s + x)

        return let(let(tagged, starts), total)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.when(F.size(h) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
        .otherwise(F.array().cast("array<bigint>")))
    # Most texts repeat nothing, which a hash set tells without sorting.
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def text_statistics(text: str) -> Column:
    """Struct of counts (all long) over the whole text column ``text``; null counts as empty."""
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.regexp_replace(t, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
            count_chars(t, "#*$%&|<>").cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.split(t, "\n")).cast("long").alias("n_lines"),
            count_chars(t, r"\p{Lu}").cast("long").alias("n_capitals"),
            count_chars(t, "!").cast("long").alias("n_exclaims"))

    return let(words_of(t), counts)


def base_failed(stats: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


@dataclass(frozen=True)
class Condition:
    """``measure > threshold`` if ``above``, else ``measure <= threshold``."""

    measure: str
    above: bool
    threshold: float

    def column(self, stats: Column) -> Column:
        value = measure(stats, self.measure)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a text that meets all conditions of any rule is rejected, others are kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def kept(self, stats: Column) -> Column:
        """Ordered conditional expression over a statistics struct."""
        verdict = F.when(base_failed(stats), F.lit(False))
        for rule in self.rules:
            verdict = verdict.when(reduce(Column.__and__, [c.column(stats) for c in rule]), F.lit(False))
        return verdict.otherwise(F.lit(True))


def learn_rules(rows: list[tuple[dict[str, float], bool]], max_conditions: int = 3, cuts: int = 40,
                precision: float = 0.95, support: int = 3) -> DecisionList:
    """Sequential covering: grow a conjunction, prune it, take out what it covers, repeat.

    ``rows`` holds measures and whether the text is bad.  Two thirds of the
    rows grow rules, the rest prune them.  A rule is taken while at least
    ``precision`` of the rows it newly covers are bad and it covers
    ``support`` bad rows.  Sets of rows are integers with one bit per row.
    """
    bad = sum(1 << i for i, (_, b) in enumerate(rows) if b)
    everything = (1 << len(rows)) - 1
    held = sum(1 << i for i in range(0, len(rows), 3))
    tests: dict[Condition, int] = {}
    for name in MEASURES:
        values = sorted({r[name] for r, _ in rows})
        marks = sorted({values[len(values) * k // cuts] for k in range(cuts)} | set(values[-1:])) if values else []
        for low, high in zip(marks, marks[1:], strict=False):
            cut = (low + high) / 2
            over = sum(1 << i for i, (r, _) in enumerate(rows) if r[name] > cut)
            tests[Condition(name, True, cut)] = over
            tests[Condition(name, False, cut)] = everything & ~over

    def purity(rows_met: int) -> float:
        # Counting one good row more keeps tiny pure covers from winning.
        return (rows_met & bad).bit_count() / (rows_met.bit_count() + 1)

    def cover(rule: list[Condition], among: int) -> int:
        return reduce(lambda s, c: s & tests[c], rule, among)

    rules: list[tuple[Condition, ...]] = []
    left = everything
    while (left & bad).bit_count() >= support and tests:
        rule: list[Condition] = []
        grown = left & ~held
        while len(rule) < max_conditions and grown & ~bad:
            best = max(tests, key=lambda c: (grown & tests[c] & bad).bit_count()
                       * (purity(grown & tests[c]) - purity(grown)))
            if purity(grown & tests[best]) <= purity(grown):
                break
            rule.append(best)
            grown &= tests[best]
        while len(rule) > 1 and purity(cover(rule[:-1], left & held)) >= purity(cover(rule, left & held)):
            rule.pop()
        met = cover(rule, left)
        good = (met & ~bad).bit_count()
        if not rule or (met & bad).bit_count() < support or good > (1 - precision) * met.bit_count():
            break
        rules.append(tuple(rule))
        left &= ~met
    return DecisionList(tuple(rules))


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", sample: int = 6000) -> DecisionList:
    """Learn a decision list from at most ``sample`` labelled documents.

    The sample takes the labelled ids of smallest hash, so it doesn't depend
    on row order.  Texts that fail the base check take no part.  Without
    labelled rows the list is empty and keeps all that pass the base check.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), (F.col(label_col) == 0).alias("bad"))
              .orderBy(F.xxhash64("id"), "id", "bad").limit(sample))
    joined = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    stats = F.col("s")
    measured = joined.select("id", "bad", text_statistics("text").alias("s")).select(
        "id", "bad", base_failed(stats), *[measure(stats, m).alias(m) for m in MEASURES])
    # Failed texts are left out here: as a filter the check would move below the join, to all documents.
    rows = sorted((tuple(r) for r in measured.collect() if not r[2]), key=str)
    return learn_rules([(dict(zip(MEASURES, r[3:], strict=True)), r[1]) for r in rows])


def score_quality(docs: DataFrame, rules: DecisionList, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, all statistics, ``base_failed`` and ``kept`` for every row."""
    stats = docs.select(F.col(id_col), text_statistics(text_col).alias("stats"))
    s = F.col("stats")
    return stats.select(id_col, "stats.*", base_failed(s).alias("base_failed"), rules.kept(s).alias("kept"))


def drop_low_quality(docs: DataFrame, rules: DecisionList, text_col: str = "text") -> DataFrame:
    """The rows whose text the rules keep, with all their columns."""
    return docs.where(let(text_statistics(text_col), rules.kept))
