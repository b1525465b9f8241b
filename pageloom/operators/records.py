"""Page records: stored HTML files to (id, text, title, links, images) rows.

* ``extract_records`` keeps one record per input row (repeats kept).
* ``current_records`` keeps one record per file id: the latest fetch, ties to the greatest html and
  then the greatest path, with ``versions`` counting the distinct (path, fetched_at, html) rows.
  Winners are chosen before parsing, so each page is parsed once, and the version count only
  shuffles keys and a hash of the html, never the html itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.functions.text import (
    NON_ASCII,
    ascii_strip,
    bucket_from_path,
    clean_text,
    drop_empty,
    id_from_path,
    letter_strip,
    strip_ws,
)
from pageloom.operators.html import page_record_fields, parse_pass, text_and_language
from pageloom.operators.ordering import latest_rows

STR_ARRAY = T.ArrayType(T.StringType())

PARSED_FIELDS = [
    T.StructField("div_texts", STR_ARRAY),
    T.StructField("p_texts", STR_ARRAY),
    T.StructField("title_raw", T.StringType()),
    T.StructField("hrefs", STR_ARRAY),
    T.StructField("srcs", STR_ARRAY),
]

RECORD_COLUMNS = ["text", "title", "links", "images"]


def with_ids(page_files: DataFrame) -> DataFrame:
    return page_files.withColumn("id", id_from_path("path")).withColumn("bucket", bucket_from_path("path"))


def select_files(page_files: DataFrame, buckets=None, sections=None) -> DataFrame:
    """Keep files in the given bucket folders whose id starts with one of the section prefixes."""
    df = with_ids(page_files)
    if buckets is not None:
        df = df.where(F.col("bucket").isin([str(b) for b in buckets]))
    if sections is not None:
        cond = F.lit(False)
        for s in sections:
            cond = cond | F.col("id").startswith(str(s))
        df = df.where(cond)
    return df


def _title(raw: Column) -> Column:
    stripped = ascii_strip(raw)
    return (
        F.when(raw.isNull() | (raw == ""), F.array(F.lit("")))
        .when(stripped == "", F.array().cast(STR_ARRAY))
        .otherwise(F.array(stripped))
    )


def finish_records(parsed: DataFrame) -> DataFrame:
    """Turn the parse pass's raw parts into the record's text, title, links and images."""
    texts = F.transform(F.concat(F.col("div_texts"), F.col("p_texts")), ascii_strip)
    links = F.filter(
        F.transform(F.col("hrefs"), lambda h: F.regexp_replace(h, NON_ASCII, "")),
        lambda h: h.isNotNull() & (h != ""),
    )
    return (
        parsed.withColumn("text", clean_text(drop_empty(texts)))
        .withColumn("title", _title(F.col("title_raw")))
        .withColumn("links", links)
        .withColumn("images", drop_empty("srcs"))
        .drop(*[f.name for f in PARSED_FIELDS])
    )


def parse_records(df: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """Parse html_col of df into record columns, carrying the keep columns along."""
    return finish_records(parse_pass(df, html_col, keep, page_record_fields, PARSED_FIELDS))


def accented_text(page_files: DataFrame, ascii_langs: list[str]) -> DataFrame:
    """id, lang, text and words of every current page, with accented letters kept.

    lang is the page's declared language without its region. Pages in one of ascii_langs are cleaned to ASCII as
    in the page records.
    """
    winners = latest_fetch(with_ids(page_files))
    fields = [f for f in PARSED_FIELDS if f.name in ("div_texts", "p_texts")] + [T.StructField("lang", T.StringType())]
    parsed = parse_pass(winners, "html", ["id"], text_and_language, fields)
    lang = F.substring_index(F.lower(strip_ws("lang")), "-", 1)
    raw = F.concat("div_texts", "p_texts")
    ascii_only = F.col("lang").isin([x.lower() for x in ascii_langs])
    texts = F.when(ascii_only, F.transform(raw, ascii_strip)).otherwise(F.transform(raw, letter_strip))
    cleaned = parsed.withColumn("lang", lang).select("id", "lang", clean_text(drop_empty(texts)).alias("text"))
    return cleaned.withColumn("words", F.array_remove(F.split("text", "[^\\p{L}\\p{M}]+"), ""))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the scan yields fewer splits than that.

    Large inputs already split into many more tasks than cores and are left as they are; a table
    stored as a few big row groups would otherwise be parsed by a few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def extract_records(page_files: DataFrame, buckets=None, sections=None) -> DataFrame:
    """One record per selected page_files row: bucket, id, path, text, title, links, images."""
    files = spread(select_files(page_files, buckets, sections))
    recs = parse_records(files, ["bucket", "id", "path"])
    return recs.select("bucket", "id", "path", *RECORD_COLUMNS)


def html_key(html="html") -> Column:
    """A fixed-size stand-in for the html when only equality matters."""
    return F.sha2(F.col(html) if isinstance(html, str) else html, 256)


def version_counts(files_with_ids: DataFrame) -> DataFrame:
    """id -> number of distinct (path, fetched_at, html) rows; only keys and html hashes shuffle."""
    # two levels, so an id with very many versions is spread over tasks: distinct keys are shuffled
    # on all key columns, and the per-id count is combined map-side before its shuffle
    keys = files_with_ids.select("id", "path", "fetched_at", html_key().alias("hkey")).distinct()
    return keys.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))


def latest_fetch(files_with_ids: DataFrame) -> DataFrame:
    """One row per id: the winner by fetched_at (nulls oldest), then html, then path."""
    latest = latest_rows(files_with_ids, "id", "fetched_at", ["html", "path", "url"])
    return latest.select("id", "path", "fetched_at", "url", "html")


def current_urls(page_files: DataFrame) -> DataFrame:
    """id and url of every current record. Html is compared only for ids whose newest fetches differ in url."""
    files = with_ids(page_files)
    url = F.col("url")
    same = F.min(url).eqNullSafe(F.max(url)) & F.count(url).isin(F.lit(0), F.count(F.lit(1)))
    fetches = files.groupBy("id", "fetched_at").agg(F.min(url).alias("url"), same.alias("same"))
    newest = fetches.groupBy("id").agg(F.max(F.struct("fetched_at", "url", "same")).alias("w"))
    unsettled = files.join(newest.where("NOT w.same").select("id"), "id", "left_semi")
    return newest.where("w.same").select("id", "w.url").union(latest_fetch(unsettled).select("id", "url"))


def current_records(page_files: DataFrame, with_html: bool = False, with_versions: bool = False) -> DataFrame:
    """Current page records: one per file id, latest fetch.

    ``versions`` (distinct (path, fetched_at, html) rows per id) is added only when asked for: it
    needs a second aggregation over keys and a join, which jobs that only read the records skip.
    """
    files = with_ids(page_files).select("id", "path", "url", "fetched_at", "html")
    winners = latest_fetch(files)
    keep = ["id", "path", "fetched_at", "url"] + (["html"] if with_html else [])
    out = parse_records(winners, keep)
    cols = ["id", "path", "fetched_at", "url", *RECORD_COLUMNS]
    if with_versions:
        out = out.join(version_counts(files), "id")
        cols.append("versions")
    return out.select(*cols, *(["html"] if with_html else []))


def link_table(records: DataFrame) -> DataFrame:
    """One row per kept link: id, 0-based pos in links, href."""
    return records.select("id", F.posexplode("links").alias("pos", "href")).select(
        "id", F.col("pos").cast("int").alias("pos"), "href"
    )


def first_rows(records: DataFrame, n: int = 20) -> DataFrame:
    """The n records with the smallest text id (code-point order)."""
    if n <= 0:
        return records.select("id", "path", "title", "text").limit(0)
    return records.select("id", "path", "title", "text").orderBy("id").limit(n)
