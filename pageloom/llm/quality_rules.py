"""Quality rules whose cutoffs are proven on labelled documents, in DataFrame functions throughout.

Two fixed rules reject very short and mostly repeated texts. Further rules compare a share (symbols,
capitals) with a cutoff. For every stratum of text length, candidate cutoffs are tried from the mildest on.
One passes if the good labelled documents that it rejects are so few that a true false-rejection rate above
the allowed one would show so few with at most a small chance (exact binomial test). Tests stop at the first
failure; the chance is divided by the number of rules and strata (Bonferroni), so with the given confidence
no rule in force rejects more good documents of any stratum than allowed. Among passed cutoffs the one that
errs least on the labelled documents counts. Without enough labelled documents a rule isn't in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageloom.llm.text import let, shingle_hashes, words

WINDOW_WORDS = 8
#: Lower ends, in words, of the strata.
STRATA = (0, 100, 400)
#: Candidate cutoffs of each rule, mildest first.
CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02, 0.01),
    "capital_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
}


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more; windows are the hashes in text order."""

    def starts(by_hash: Column) -> Column:
        n = F.greatest(F.lit(0), F.size(by_hash) - F.lit(1))
        twins = F.zip_with(F.slice(by_hash, F.lit(1), n), F.slice(by_hash, F.lit(2), n), lambda a, b: F.when(
            a["hash"] == b["hash"], F.array(a["at"], b["at"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))

    def covered(at: Column) -> Column:
        gaps = F.zip_with(at, F.slice(at, F.lit(2), F.size(at)), lambda a, b: F.coalesce(b - a, F.lit(WINDOW_WORDS)))
        return F.aggregate(gaps, F.lit(0), lambda n, gap: n + F.least(gap, F.lit(WINDOW_WORDS)))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        let(let(ordered, starts), covered)
    )


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts and shares that the rules use, from the whole text; docs must have none of these columns.

    n_words; word_chars, characters in words; n_symbols, characters #*$%&|<>; n_dup_lines, lines with a word that
    equal an earlier line; n_repeat_words, words in eight-word windows that occur twice or more; symbol_share and
    capital_share of word_chars. All are 0 for a null or blank text.
    """
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.select(F.struct("*").alias("row"), words(F.col("text")).alias("words"), lines.alias("lines"))
        .withColumn("joined", F.array_join("words", ""))
        .withColumn("windows", shingle_hashes(F.transform("words", lambda w: F.xxhash64(w)), WINDOW_WORDS))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length("joined").cast("long"))
        .withColumn("n_symbols", F.col("word_chars") - F.length(F.regexp_replace("joined", "[#*$%&|<>]+", "")))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_repeat_words", _repeated_words(F.col("windows")).cast("long"))
    )
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    capitals = F.col("word_chars") - F.length(F.regexp_replace("joined", r"\p{Lu}+", ""))
    shares = [(F.col("n_symbols") / chars).alias("symbol_share"), (capitals / chars).alias("capital_share")]
    return counted.select("row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *shares)


def base_failed() -> Column:
    """The fixed rules: fewer than 20 words, or over 30% of the words repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def stratum() -> Column:
    return sum((F.when(F.col("n_words") >= low, 1).otherwise(0) for low in STRATA[1:]), F.lit(0))


def at_most(k: Column, n: Column, rate: float) -> Column:
    """Exact chance that at most k of n independent cases occur, each with the given rate; 1 where k >= n * rate,
    since no test passes there."""
    first = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)),
        lambda total, i: total + F.log((n - i + 1) / i),
    )
    rest = F.aggregate(
        F.when(k > 0, F.sequence(k, F.lit(1).cast("long"), F.lit(-1).cast("long"))).otherwise(F.array().cast("array<bigint>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda at, i: let(at["term"] * i / (n - i + 1) * F.lit((1 - rate) / rate), lambda term: F.struct(
            term.alias("term"), (at["total"] + term).alias("total"))),
        lambda at: at["total"],
    )
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(F.exp(first) * rest)


def proven_cutoffs(labelled: DataFrame, allowed: float = 0.1, chance: float = 0.05) -> DataFrame:
    """One row per stratum with the cutoff of each rule, null where none is proven.

    labelled has the statistics and quality (1 good, 0 bad, null ignored) of labelled documents; those that the
    fixed rules reject don't count. allowed is the false-rejection rate that all rules together may reach in a stratum.
    """
    tests = len(STRATA) * len(CUTOFFS)
    rule = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.array(*map(F.lit, cuts)).alias("cuts"), F.col(name).alias("share"))
        for name, cuts in CUTOFFS.items()
    ]))
    judged = labelled.where(~base_failed() & F.col("quality").isin(0, 1)).select(
        stratum().alias("stratum"), "quality", rule.alias("r")
    )
    caught = F.size(F.filter(F.col("r.cuts"), lambda c: F.col("r.share") <= c)) + 1  # the first cutoff that rejects it
    counts = judged.groupBy("stratum", F.col("r.rule").alias("rule"), "quality", caught.alias("caught")).count()
    one = Window.partitionBy("stratum", "rule")
    levels = F.explode(F.sequence(F.lit(1), F.lit(max(map(len, CUTOFFS.values()))))).alias("level")
    good, bad, hit = F.col("quality") == 1, F.col("quality") == 0, F.col("caught") <= F.col("level")
    count = lambda what: F.coalesce(F.sum(F.when(what, F.col("count"))), F.lit(0)).cast("long")
    tried = (
        counts.select("*", levels)
        .groupBy("stratum", "rule", "level")
        .agg(count(good).alias("n"), count(good & hit).alias("k"), count(bad & ~hit).alias("missed"))
        .withColumn("chance", at_most(F.col("k"), F.col("n"), allowed / len(CUTOFFS)))
        .withColumn("failed", F.max(F.when(F.col("chance") > chance / tests, 1).otherwise(0)).over(one.orderBy("level")))
        .where("failed = 0")
    )
    best = tried.groupBy("stratum", "rule").agg(F.min_by("level", F.struct(F.col("k") + F.col("missed"), "level")).alias("level"))
    cutoff = lambda name: F.max(F.when(F.col("rule") == name, F.element_at(F.array(*map(F.lit, CUTOFFS[name])), F.col("level"))))
    return best.groupBy("stratum").agg(*[cutoff(name).alias(f"most_{name}") for name in CUTOFFS])


def judge(statistics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add base_failed and kept to rows that have the statistics. The cutoffs, a row per stratum, go to every task."""
    joined = statistics.withColumn("stratum", stratum()).join(F.broadcast(cutoffs), "stratum", "left").drop("stratum")
    over = [F.coalesce(F.col(name) > F.col(f"most_{name}"), F.lit(False)) for name in CUTOFFS]
    return (
        joined.withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~over[0] & ~over[1])
        .drop(*[f"most_{name}" for name in CUTOFFS])
    )
