"""Drop lines whose template recurs across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.common import discard, written
from framewise.llm.expressions import let, words_of


def fields_masked(line: Column) -> Column:
    """The tokens of a line, those with a digit as ``<*>``; all as they are where most of them have one."""
    field = r"[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
    masked = words_of(F.when(line.rlike("[0-9]"), F.regexp_replace(line, field, "<*>")).otherwise(line))
    return let(masked, lambda t: F.when(2 * F.size(F.array_remove(t, "<*>")) < F.size(t), words_of(line)).otherwise(t))


def allowed_changes(n: Column, most: int) -> Column:
    """Number of places in which lines of ``n`` tokens may differ: a fifth, and at most ``most``."""
    return F.least(F.floor(n / 5).cast("int"), F.lit(most))


def meeting_keys(tokens: Column, node: Column, depth: int, most: int) -> Column:
    """Hashes of any two pieces of a line behind its first ``depth`` tokens, cut into two more than changes are allowed.

    Lines of one node that differ in no more places than allowed agree in
    two pieces at least, wherever the changes are; other lines seldom do.
    """
    def pieces(s: Column) -> Column:
        width = F.ceil((F.size(s["t"]) - depth) / (s["d"] + 2)).cast("int")
        return F.transform(F.sequence(F.lit(0), s["d"] + 1), lambda i: F.xxhash64(
            s["node"], i, F.slice(s["t"], F.lit(depth + 1) + i * width, width)))

    line = F.struct(tokens.alias("t"), node.alias("node"), allowed_changes(F.size(tokens), most).alias("d"))
    return let(let(line, pieces), lambda p: F.flatten(F.transform(p, lambda x, i: F.transform(
        F.slice(p, i + 2, F.size(p)), lambda y: F.xxhash64(x, y)))))


def outline(tokens: Column, depth: int, parts: int = 32) -> Column:
    """A line behind its first ``depth`` tokens as ``parts`` short codes.  Lines differ in no more codes than tokens."""
    def codes(t: Column) -> Column:
        width = F.greatest(F.ceil((F.size(t) - depth) / parts), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.shiftright(
            F.hash(F.slice(t, F.lit(depth + 1) + i * width, width)), 16).cast("short"))

    return let(tokens, codes)


def differences(a: str, b: str) -> Column:
    """Number of places in which two arrays of one length differ."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x != y), lambda x: x))


def lines_like_earlier_ones(lines: DataFrame, depth: int, most: int) -> DataFrame:
    """Lines (column ``line_key``) that are variants of a template an earlier document keeps.

    ``lines`` has each distinct line once: ``line_key``, ``first`` (its first
    document), ``node`` and ``tokens`` (as hashes).  A line is a variant if any
    line of an earlier document differs from it in few places, else it is a template.
    Variants of a template go.  A line that is only like other variants stays, so
    that every line taken out is like one that is still there.

    All lines that meet under a key are compared where that matters: most
    variants are like the earliest line there, which is tried first; only the
    others are compared with every earlier line, and then with every template.
    The number of passes is the same for any input.
    """
    # Keys first, on their own: next to explode, the outline would be worked out again for every key.
    keyed = lines.select("line_key", "first", allowed_changes(F.size("tokens"), most).alias("allowed"),
                         outline(F.col("tokens"), depth).alias("outline"),
                         F.array_distinct(meeting_keys(F.col("tokens"), F.col("node"), depth, most)).alias("keys"))
    cells = keyed.select("line_key", "first", "allowed", "outline", F.explode("keys").alias("key"))
    earliest = (cells.groupBy("key").agg(F.min(F.struct("first", "line_key")).alias("t"), F.max("first").alias("last"))
                .where("t.first < last").select("key", F.col("t.line_key").alias("earliest")))
    met = written(cells.join(earliest, "key"), "meeting-lines")
    texts = lines.select("line_key", "tokens")
    fixed = lines.select(F.col("line_key").alias("like"), F.col("tokens").alias("fixed"))

    def pairs(later: DataFrame, earlier: DataFrame, name: str) -> DataFrame:
        """Lines of ``later`` with those of ``earlier`` (as ``like``) that they are variants of."""
        others = earlier.select("key", F.col("line_key").alias("like"), F.col("first").alias("since"),
                                F.col("outline").alias("other"))
        close = (later.join(others, "key").where("first > since").where(differences("outline", "other") <= F.col("allowed"))
                 .select("line_key", "like", "allowed").distinct())
        return written(close.join(texts, "line_key").join(fixed, "like")
                       .where(differences("tokens", "fixed") <= F.col("allowed")).select("line_key", "like"), name)

    first_try = pairs(met, met.where("line_key = earliest"), "like-earliest")
    second_try = pairs(met.join(first_try, "line_key", "left_anti"), met, "like-others")
    variants = written(first_try.union(second_try).select("line_key").distinct(), "variants")
    gone = (first_try.union(second_try).join(variants.withColumnRenamed("line_key", "like"), "like", "left_anti")
            .select("line_key").distinct())
    open_ones = met.join(variants, "line_key", "left_semi").join(gone, "line_key", "left_anti")
    last_try = pairs(open_ones, met.join(variants, "line_key", "left_anti"), "like-templates")
    like = written(gone.union(last_try.select("line_key")).distinct(), "like-earlier-lines")
    discard(met, first_try, second_try, variants, last_try)
    return like


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         dropped_col: str | None = None, depth: int = 3, shortest: int = 5, most: int = 4,
                         often: int = 10) -> DataFrame:
    """Remove lines whose template a document with a smaller id has.

    Lines have one template if they agree in the number of tokens, in the
    first ``depth`` tokens and in all others but a fifth, at most ``most``,
    wherever those are.  Tokens with a digit count as equal unless they are
    most of the line.  Lines of fewer than ``shortest`` tokens say too little
    for that: they go if they recur word for word in ``often`` documents.

    Every removed line has its like in an earlier document that keeps it.
    Lines that recur only inside one document stay, as do blank lines, rows
    without an id and null texts; a text whose lines all go becomes empty.
    Rows that share an id count as one document, but each loses only lines of its own text.
    Returns all rows and columns of ``docs`` with the text rewritten, and the
    number of removed lines as ``dropped_col`` if named.
    """
    split = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
        F.posexplode(F.split(F.col(text_col), "\n")).alias("pos", "line"))

    def short_code(token: Column) -> Column:
        # 16 bits keep shuffles small; one changed token in 65,536 looks unchanged.
        return F.shiftright(F.hash(token), 16).cast("short")

    def described(t: Column) -> Column:
        return F.struct(F.size(t).alias("n"), F.xxhash64(F.size(t), t).alias("line_key"),
                        F.xxhash64(F.size(t), F.slice(t, 1, depth)).alias("node"),
                        F.when(F.size(t) >= shortest, F.transform(t, short_code)).alias("tokens"))

    words = let(fields_masked(F.col("line")), lambda t: F.when(F.size(t) < shortest, words_of(F.col("line"))).otherwise(t))
    stored = written(split.select("id", "text_key", "pos", let(words, described).alias("d"))
                     .select("id", "text_key", "pos", "d.*"), "lines")
    lines = stored.where("n > 0")
    long, short = lines.where(F.col("n") >= shortest), lines.where(F.col("n") < shortest)
    distinct = long.groupBy("line_key", "node").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    distinct = written(distinct, "distinct-lines")
    crowded = distinct.groupBy("node").agg(F.min("line_key").alias("a"), F.max("line_key").alias("b")).where("a <> b")
    candidates = written(distinct.join(crowded, "node", "left_semi").select("line_key", "first"), "candidates")
    texts = (long.join(candidates, "line_key").where("id = first").select("line_key", "first", "node", "tokens")
             .dropDuplicates(["line_key"]))
    texts = written(texts, "candidate-texts")
    like = lines_like_earlier_ones(texts, depth, most)
    common = (short.select("line_key", "id").distinct().groupBy("line_key")
              .agg(F.min("id").alias("first"), F.count("id").alias("n")).where(F.col("n") >= often))
    # Without a first document, a line goes from all documents.
    repeated = (distinct.where("first < last").select("line_key", "first").union(common.select("line_key", "first"))
                .union(like.select("line_key", F.lit(None).cast(distinct.schema["first"].dataType))))
    gone = written(lines.select("id", "text_key", "pos", "line_key").join(repeated, "line_key")
                   .where("first IS NULL OR id > first")
                   .groupBy(F.col("id").alias("gone_id"), F.col("text_key").alias("gone_key"))
                   .agg(F.collect_set("pos").alias("gone")), "recurring-lines")
    discard(stored, distinct, candidates, texts)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"),
                        F.xxhash64(docs[text_col]).alias("text_key"))
    joined = whole.join(gone, (F.col("id") == F.col("gone_id")) & (F.col("text_key") == F.col("gone_key")), "left")
    text = F.col("row")[text_col]

    def rest(split: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("gone"))
        return F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n")

    clean = F.when(F.col("gone").isNull(), text).otherwise(let(F.split(text, "\n"), rest))
    columns = [clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    if dropped_col:
        columns.append(F.coalesce(F.size("gone"), F.lit(0)).alias(dropped_col))
    return joined.select(*columns)
