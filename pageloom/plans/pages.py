"""Jobs over stored page files: extraction, validation, current records and text features."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.functions.text import id_from_path, words
from pageloom.operators import features as FT
from pageloom.operators import records as R
from pageloom.plans import common as C
from pageloom.session import materialize, new_output_dir
from pageloom.sources import files as IO
from pageloom.sources.record_store import RecordStore

STR_ARRAY = T.ArrayType(T.StringType())

RECORD_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("title", STR_ARRAY),
    T.StructField("links", STR_ARRAY),
    T.StructField("images", STR_ARRAY),
])

# the published page-record schema: field order and types, nothing nullable
AVRO_RECORD_SCHEMA = json.dumps({
    "type": "record",
    "name": "Page",
    "fields": [
        {"name": "id", "type": "string"},
        {"name": "images", "type": {"type": "array", "items": "string"}},
        {"name": "links", "type": {"type": "array", "items": "string"}},
        {"name": "text", "type": "string"},
        {"name": "title", "type": {"type": "array", "items": "string"}},
    ],
})
AVRO_FIELDS = ["id", "images", "links", "text", "title"]


def extract_page_records(spark: SparkSession, data_dir: str, buckets=None, sections=None, out_dir: str | None = None) -> DataFrame:
    """Records of the selected page files, written as JSON lines in one folder per bucket and read back."""
    out = out_dir or new_output_dir(spark, "page_records")
    recs = R.extract_records(C.page_files(spark, data_dir), buckets, sections)
    IO.write_json_lines(recs, out, partition_by=["bucket"])
    back = IO.read_json_lines(spark, out, RECORD_SCHEMA)
    return back.select(*RECORD_SCHEMA.fieldNames())


def records_from_folder(spark: SparkSession, folder: str, buckets=None, prefixes=None) -> DataFrame:
    """Page records, with their html, of the HTML files '<bucket>/<id>_raw_html.txt' in a folder.

    buckets and prefixes (of ids) choose files by name; others are never opened.
    """
    files = IO.read_html_files(spark, folder, buckets, prefixes)
    records = R.parse_records(R.with_ids(files), ["bucket", "id", "html"])
    return records.select("bucket", "id", "html", *R.RECORD_COLUMNS)


def accented_page_text(spark: SparkSession, data_dir: str, ascii_langs=()) -> DataFrame:
    """Text and words of current pages with accented letters kept, except for pages in one of ascii_langs."""
    return R.accented_text(C.page_files(spark, data_dir), list(ascii_langs))


def raw_page_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fault flags per distinct page file; faulty rows go to a quarantine table.

    Only keys, flags and a hash of the html are grouped; the html of faulty files is fetched for the quarantine.
    """
    pf = C.page_files(spark, data_dir).withColumn("_h", R.html_key())
    key = ["path", "url", "fetched_at", "_h"]
    grouped = pf.groupBy(
        *key,
        F.length("html").cast("long").alias("html_chars"),
        (F.regexp_replace("html", "[ \\t\\n\\x0B\\f\\r]+", "") == "").alias("empty"),
        (~F.col("html").rlike("(?i)</html>")).alias("truncated"),
    ).agg(F.count(F.lit(1)).alias("copies"))
    name = F.substring_index(F.col("path"), "/", -1)
    flags = (
        grouped.withColumn("bad_path", ~name.rlike("(?i)^[0-9]+_raw_html\\.txt$"))
        .withColumn("no_url", F.col("url").isNull())
        .withColumn("no_time", F.col("fetched_at").isNull())
        .withColumn("duplicate", F.col("copies") > 1)
    )
    ok = ~(F.col("empty") | F.col("truncated") | F.col("bad_path") | F.col("no_url") | F.col("no_time") | F.col("duplicate"))
    flags = materialize(flags.withColumn("ok", ok))
    out = out_dir or new_output_dir(spark, "page_quarantine")
    bad = flags.where(~F.col("ok")).alias("bad")
    same = [F.col(f"bad.{c}").eqNullSafe(F.col(f"file.{c}")) for c in key]
    faulty = pf.alias("file").join(bad, same).select("bad.*", "file.html").dropDuplicates(key)
    faulty.drop("_h").write.mode("errorifexists").parquet(out)
    return flags.select(
        "path", "fetched_at", "html_chars", "copies", "empty", "truncated", "bad_path", "no_url", "no_time",
        "duplicate", "ok",
    )


def page_records_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None, batches: int = 1) -> DataFrame:
    """Merge page files into a stored records table keyed by id, in `batches` id-independent slices."""
    store = RecordStore(spark, table_dir or new_output_dir(spark, "page_records_table"))
    pf = C.page_files(spark, data_dir)
    if batches <= 1:
        store.merge(pf)
    else:
        # slices cut by a hash of the full row, so each slice mixes ids and fetch times
        slot = F.pmod(F.xxhash64("path", "fetched_at", "html"), F.lit(batches))
        for b in range(batches):
            store.merge(pf.where(slot == b))
    return store.read()


def page_link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept link of every current record, with its position in the page."""
    return R.link_table(C.current_records(spark, data_dir))


def page_lookup_by_id(spark: SparkSession, data_dir: str, k=None) -> DataFrame:
    """The current record of one file id, compared as text; the filter runs before any parsing.

    Without k, the smallest stored file id (code-point order) is looked up.
    """
    if k is None:
        k = C.page_files(spark, data_dir).select(F.min(id_from_path("path"))).first()[0]
        if k is None:
            return R.current_records(C.page_files(spark, data_dir).limit(0)).select(
                "id", "path", "text", "title", "links", "images")
    key = str(k)
    pf = C.page_files(spark, data_dir).where(id_from_path("path") == key)
    return R.current_records(pf).select("id", "path", "text", "title", "links", "images")


def first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n current records with the smallest ids; only those n pages are parsed."""
    pf = C.page_files(spark, data_dir)
    if n <= 0:
        return R.first_rows(R.current_records(pf.limit(0)), 0)
    ids = pf.select(id_from_path("path").alias("id")).distinct().orderBy("id").limit(n)
    # at most n ids, so the broadcast is bounded by the parameter
    chosen = R.with_ids(pf).join(F.broadcast(ids), "id", "left_semi").drop("id", "bucket")
    return R.first_rows(R.current_records(chosen), n)


def publish_records_avro(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate records against the declared schema, write Avro, and return the files read back."""
    recs = R.extract_records(C.page_files(spark, data_dir)).select(*AVRO_FIELDS)
    recs = recs.persist()
    try:
        def no_null_items(c):
            return F.coalesce(F.forall(c, lambda x: x.isNotNull()), F.lit(False))

        ok = (
            F.col("id").isNotNull() & F.col("text").isNotNull()
            & no_null_items("images") & no_null_items("links") & no_null_items("title")
        )
        bad = recs.where(~ok).count()
        if bad:
            raise ValueError(f"{bad} page records violate the declared record schema; nothing written")
        out = out_dir or new_output_dir(spark, "page_records_avro")
        IO.write_avro(recs, out, AVRO_RECORD_SCHEMA)
    finally:
        recs.unpersist()
    return IO.read_avro(spark, out).select(*AVRO_FIELDS)


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current record's text split at single spaces, empty tokens kept."""
    return FT.tokenize_space(C.current_records(spark, data_dir))


def page_ngrams(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Word n-grams of each current record, in order, repeats kept."""
    return FT.ngrams(C.current_records(spark, data_dir), n)


def bag_of_words(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Per current record, counts of the corpus's most frequent terms (fixed vocabulary)."""
    return FT.bag_of_words(C.current_records(spark, data_dir), size)


def tfidf_terms(spark: SparkSession, data_dir: str, tf: str = "raw", idf: str = "plain") -> DataFrame:
    """Every (record, term) with its count, scaled term frequency, inverse document frequency and weight."""
    return FT.tfidf_terms(C.current_records(spark, data_dir), tf, idf)


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 50, counters: int = 2000) -> DataFrame:
    """Most frequent terms of current pages in one pass, from mergeable heavy-hitter summaries."""
    return FT.approx_top_terms(C.current_records(spark, data_dir), k, counters)


def site_page_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-case url host: pages, labelled and sponsored shares, mean links, images and words."""
    from pageloom.operators.links import page_host

    recs = C.current_records(spark, data_dir)
    labs = C.deduped_labels(spark, data_dir).where(F.col("label").isNotNull()).select("id", "label")
    prof = recs.select(
        "id", page_host("url").alias("host"), F.size("links").alias("nl"), F.size("images").alias("ni"),
        F.size(words("text")).alias("nw"),
    ).join(labs, "id", "left")
    agg = prof.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label") == 1).alias("sponsored"),
        F.avg("nl").alias("avg_links"),
        F.avg("ni").alias("avg_images"),
        F.avg("nw").alias("avg_words"),
    )
    return agg.select(
        "host", "pages", "labelled", "sponsored",
        F.when(F.col("labelled") > 0, F.col("sponsored") / F.col("labelled")).alias("sponsored_share"),
        "avg_links", "avg_images", "avg_words",
    )


# Reference SQL (DuckDB) for the page-file checks.
RAW_PAGE_VALIDATION_SQL = """
WITH g AS (SELECT path, url, fetched_at, html, count(*) AS copies FROM page_files GROUP BY ALL),
f AS (
  SELECT path, fetched_at, CAST(length(html) AS BIGINT) AS html_chars, copies,
         regexp_replace(html, '[ \\t\\n\\x0B\\f\\r]+', '', 'g') = '' AS empty,
         NOT contains(lower(html), '</html>') AS truncated,
         NOT regexp_matches(string_split(path, '/')[-1], '^[0-9]+_raw_html\\.txt$', 'i') AS bad_path,
         url IS NULL AS no_url, fetched_at IS NULL AS no_time, copies > 1 AS duplicate
  FROM g)
SELECT *, NOT (empty OR truncated OR bad_path OR no_url OR no_time OR duplicate) AS ok FROM f
"""
