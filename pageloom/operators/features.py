"""Text features: tokens, n-grams, term counts, hashed term frequencies, IDF and TF-IDF tables.

Per-record work stays in Catalyst or JVM ML transformers. Corpus-wide statistics (document
frequencies, vocabularies) are aggregations whose results are joined back; only tables with a size
bound (a vocabulary of V terms) become driver-side literals.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageloom.functions.text import let, split_space, terms, words
from pageloom.session import materialize

TF_MODES = ("raw", "max", "l2")
IDF_MODES = ("plain", "smooth")
#: Most frequent terms whose document frequencies go to every executor. They make up most of any text, however long it is.
COMMON_TERMS = 20_000


def tokenize_space(records: DataFrame) -> DataFrame:
    return records.select("id", split_space("text").alias("tokens"))


def ngrams(records: DataFrame, n: int = 2) -> DataFrame:
    """Word n-grams (space-joined runs of n words); fewer than n words gives []."""
    w = records.select("id", words("text").alias("words"))
    return NGram(n=n, inputCol="words", outputCol="ngrams").transform(w).select("id", "ngrams")


def counted_terms(text) -> Column:
    """The distinct terms of a text with their counts, as array<struct<term, count>> in order of the terms.

    Runs of equal terms are measured in the sorted list, so counting needs no shuffle.
    """

    def runs(s: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(s)), lambda i: (i == 1) | (F.get(s, i - 1) != F.get(s, i - 2)))
        return let(starts, lambda at: F.zip_with(
            at, F.concat(F.slice(at, F.lit(2), F.size(at)), F.array(F.size(s) + 1)),
            lambda a, b: F.named_struct(F.lit("term"), F.get(s, a - 1), F.lit("count"), (b - a).cast("long")),
        ))

    none = F.array().cast("array<struct<term: string, count: bigint>>")
    return let(F.sort_array(terms(text)), lambda s: F.when(F.size(s) > 0, runs(s)).otherwise(none))


def term_counts(records: DataFrame, *others: str) -> DataFrame:
    """(id, others, term, count): occurrences of each term in each record."""
    return records.select("id", *others, F.inline(counted_terms("text")))


def vocabulary(counts: DataFrame, size: int) -> DataFrame:
    """The size most frequent terms (ties by term), with 0-based index; at most size rows."""
    totals = counts.groupBy("term").agg(F.sum("count").alias("n"))
    top = totals.orderBy(F.col("n").desc(), F.col("term").asc()).limit(size)
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    # the window runs over at most `size` rows
    return top.withColumn("index", (F.row_number().over(w) - 1).cast("int")).select("term", "index")


def bag_of_words(records: DataFrame, size: int = 20) -> DataFrame:
    """Per record, counts of the corpus's `size` most frequent terms.

    The (id, term, count) table is checkpointed once; the vocabulary (at most `size` terms, a bound
    set by the caller) is taken from it and applied as a literal set, so pages are parsed once.
    """
    counts = materialize(term_counts(records))
    vocab = [r["term"] for r in vocabulary(counts, size).orderBy("index").collect()]
    index = F.array_position(F.array(*[F.lit(t) for t in vocab]), F.col("term")) - 1 if vocab else F.lit(-1)
    kept = counts.where(F.col("term").isin(vocab))
    return kept.select("id", "term", index.cast("int").alias("index"), "count")


def tfidf_terms(records: DataFrame, tf: str = "raw", idf: str = "plain") -> DataFrame:
    """Every (record, distinct term): count, tf (raw, max or l2 scaled), idf (plain or smooth), weight.

    Each record's counts and their scale are found within its row and stored, so the records are parsed a single time for
    their number, the document frequencies and the result. Rows of the COMMON_TERMS most frequent terms get their document
    frequency where they are; only rows of rarer terms are shuffled to be joined with theirs.
    """
    if tf not in TF_MODES or idf not in IDF_MODES:
        raise ValueError(f"tf must be one of {TF_MODES}, idf one of {IDF_MODES}")
    counted = materialize(records.select("id", counted_terms("text").alias("terms")))
    counts = F.col("terms.count")
    scale = {
        "raw": F.lit(1.0),
        "max": F.array_max(counts).cast("double"),
        "l2": F.sqrt(F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n * n)),
    }[tf]
    terms_of = counted.select("id", scale.alias("scale"), F.inline("terms"))
    dfreq = materialize(terms_of.groupBy("term").agg(F.count(F.lit(1)).alias("_df")))
    # at most COMMON_TERMS rows, so the broadcast stays small however many terms there are
    common = F.broadcast(dfreq.orderBy(F.col("_df").desc(), "term").limit(COMMON_TERMS))
    rare = terms_of.join(common, "term", "left_anti")
    with_df = terms_of.join(common, "term").unionByName(rare.join(dfreq, "term"))
    tf_col = F.col("count") / F.col("scale")
    denom = F.col("_df") if idf == "plain" else F.col("_df") + 1
    idf_col = F.log(F.lit(float(counted.count())) / denom)
    return with_df.select(
        "id", "term", "count", tf_col.alias("tf"), idf_col.alias("idf"), (tf_col * idf_col).alias("weight")
    )


def hashed_features(labelled: DataFrame, num_features: int = 20) -> DataFrame:
    """Labelled feature table: n_terms, links_cnt, images_cnt, tf (hashed counts) and features
    (tf x ln((N+1)/(df+1)) followed by the link and image counts).

    The term lists are checkpointed before the IDF fit so that fitting and transforming read them
    without parsing the pages twice.
    """
    base = materialize(labelled.select(
        "id", "label", terms("text").alias("terms"),
        F.size("links").cast("int").alias("links_cnt"), F.size("images").cast("int").alias("images_cnt"),
    ))
    htf = HashingTF(numFeatures=num_features, inputCol="terms", outputCol="tf_vec")
    hashed = htf.transform(base)
    idf_model = IDF(inputCol="tf_vec", outputCol="tfidf_vec").fit(hashed)
    scaled = idf_model.transform(hashed)
    return scaled.select(
        "id",
        "label",
        F.size("terms").cast("long").alias("n_terms"),
        "links_cnt",
        "images_cnt",
        vector_to_array("tf_vec").alias("tf"),
        F.concat(
            vector_to_array("tfidf_vec"),
            F.array(F.col("links_cnt").cast("double"), F.col("images_cnt").cast("double")),
        ).alias("features"),
    )


def top_terms_by_label(labelled: DataFrame, k: int = 20) -> DataFrame:
    """Top k terms per label by occurrences (ties by term), with the records containing each."""
    per_label = term_counts(labelled, "label").groupBy("label", "term").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("docs"))
    # per-label top-k: row_number per label over (label, term) totals, which is one row per distinct
    # term of the label; the filter keeps k rows per label
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("term").asc())
    ranked = per_label.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("label", "rank", "term", "n", "docs")


def _misra_gries(counters: int):
    """Per-partition heavy-hitter summary: at most `counters` terms, each count an undercount by at
    most (partition terms) / (counters + 1). Summaries merge by adding counts."""
    import pandas as pd

    def run(batches):
        kept: dict = {}
        for pdf in batches:
            for term, c in pdf.groupby("term")["count"].sum().items():
                kept[term] = kept.get(term, 0) + int(c)
            if len(kept) > counters:
                cut = sorted(kept.values(), reverse=True)[counters]
                kept = {t: c - cut for t, c in kept.items() if c > cut}
        yield pd.DataFrame({"term": pd.Series(list(kept), dtype=object), "n": pd.Series(list(kept.values()), dtype="int64")})

    return run


def approx_top_terms(records: DataFrame, k: int = 50, counters: int = 2000) -> DataFrame:
    """The k most frequent terms with estimated counts, from mergeable Misra-Gries summaries.

    Each partition keeps at most `counters` terms, so the shuffle carries at most that many rows per
    partition whatever the vocabulary size. Every estimate undercounts by at most T / (counters + 1)
    (T: all term occurrences), and any term whose true count beats the k-th largest by more than
    twice that bound is returned.
    """
    from pageloom.session import ship_package

    ship_package(records.sparkSession)
    summaries = term_counts(records).select("term", "count").mapInPandas(_misra_gries(counters), "term string, n bigint")
    merged = summaries.groupBy("term").agg(F.sum("n").alias("n"))
    top = merged.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    # the window runs over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "n")
