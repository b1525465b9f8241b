"""Structured extraction from fetched portal pages: elements, listing cards, detail items and forms.

Every job starts from the latest fetch of each address; pages that did not come back with status
200 and a body are treated as missing. Parsing runs in the HTML parse pass; joins between listings,
detail pages, menus and form pages are Spark joins on the full address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.functions.text import strip_ws
from pageloom.operators import html as H
from pageloom.operators.ordering import latest_rows
from pageloom.session import materialize

ATTR_MAP = T.MapType(T.StringType(), T.StringType())
TLO_BASE = "https://tlo.example.edu"
FORMS_BASE = "https://reports.example.gov/forms/detail.aspx?form="
FORM_FIELDS = ["Description", "OMB", "Background", "RespondentPanel", "Frequency", "PublicRelease"]
MENU_ID = "MainContent_ddl_ReportForms"


def latest_pages(portal_pages: DataFrame) -> DataFrame:
    """One row per url: its latest fetch (status and html of that fetch)."""
    return latest_rows(portal_pages, "url", "fetched_at", ["http_status", "html"])


def ok_pages(portal_pages: DataFrame) -> DataFrame:
    """Latest fetches that returned 200 with a body."""
    return latest_pages(portal_pages).where((F.col("http_status") == 200) & F.col("html").isNotNull())


def _explode_pos(df: DataFrame, arr: str, keep: list[str]) -> DataFrame:
    return df.select(*keep, F.posexplode(arr).alias("pos", "_e")).withColumn("pos", F.col("pos").cast("int"))


def find_elements(pages: DataFrame, tag: str, attrs: dict | None = None, first: bool = False) -> DataFrame:
    fields = [T.StructField("els", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()), T.StructField("attrs", ATTR_MAP)])))]
    parsed = H.parse_pass(pages, "html", ["url"], H.find_fields(tag, attrs or {}, first), fields)
    return _explode_pos(parsed, "els", ["url"]).select("url", "pos", "_e.text", "_e.attrs")


def select_elements(pages: DataFrame, selector: str) -> DataFrame:
    H.parse_selector(selector)  # fail early on an unsupported selector
    fields = [T.StructField("els", T.ArrayType(T.StructType([
        T.StructField("tag", T.StringType()), T.StructField("text", T.StringType()),
        T.StructField("attrs", ATTR_MAP)])))]
    parsed = H.parse_pass(pages, "html", ["url"], H.select_fields(selector), fields)
    return _explode_pos(parsed, "els", ["url"]).select("url", "pos", "_e.tag", "_e.text", "_e.attrs")


def links_matching(pages: DataFrame, pattern: str) -> DataFrame:
    """Elements of any tag whose href contains a match of pattern (Java regex, found anywhere)."""
    fields = [T.StructField("els", T.ArrayType(T.StructType([
        T.StructField("tag", T.StringType()), T.StructField("href", T.StringType()),
        T.StructField("text", T.StringType())])))]
    parsed = H.parse_pass(pages, "html", ["url"], H.href_fields, fields)
    kept = parsed.select("url", F.filter("els", lambda e: e["href"].rlike(pattern)).alias("els"))
    return _explode_pos(kept, "els", ["url"]).select("url", "pos", "_e.tag", "_e.href", "_e.text")


def listing_cards(pages: DataFrame) -> DataFrame:
    listings = pages.where(F.col("url").contains("/technologies?page="))
    fields = [T.StructField("cards", T.ArrayType(T.StructType([
        T.StructField("valid", T.BooleanType()), T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()), T.StructField("short", T.StringType())])))]
    parsed = H.parse_pass(listings, "html", ["url"], H.card_fields, fields)
    return _explode_pos(parsed.withColumnRenamed("url", "page_url"), "cards", ["page_url"]).select(
        "page_url", "pos", "_e.valid", "_e.title", "_e.url", "_e.short"
    )


def join_url(base: str, link) -> F.Column:
    """base and link joined with exactly one '/'."""
    return F.concat(F.lit(base.rstrip("/") + "/"), F.regexp_replace(link, "^/+", ""))


def detail_items(pages: DataFrame, selector: str = "dd.us_patent_issued a") -> DataFrame:
    """(url, items): (name, url) of every anchor matched by selector on each page."""
    fields = [T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])))]
    return H.parse_pass(pages, "html", ["url"], H.anchor_items_fields(selector), fields)


def listed_technologies(pages: DataFrame, base: str = TLO_BASE) -> DataFrame:
    """Valid listing cards with the address of their detail page."""
    return listing_cards(pages).where("valid").select(
        "title", "url", "short", join_url(base, F.col("url")).alias("detail_url")
    )


def technology_scrape(portal_pages: DataFrame, base: str = TLO_BASE) -> DataFrame:
    """Valid cards joined to the patents of their detail page; cards with no patents drop out."""
    pages = ok_pages(portal_pages)
    cards = materialize(listed_technologies(pages, base))  # read twice: to find detail pages and to join them
    # only pages some card points to are parsed for patents
    targets = pages.join(cards.select(F.col("detail_url").alias("url")).distinct(), "url", "left_semi")
    items = detail_items(targets).withColumnRenamed("url", "detail_url")
    joined = cards.join(items, "detail_url", "left")
    return joined.where(F.size(F.coalesce("items", F.array())) > 0).select(
        "title", "url", "short", F.col("items").alias("patents")
    )


def menu_options(pages: DataFrame, max_items: int | None = None) -> DataFrame:
    """One row per menu option after the first (options 1..max_items-1 when capped)."""
    if max_items is not None and max_items < 2:
        raise ValueError("max_items must be at least 2")
    opt = T.StructType([T.StructField("text", T.StringType()), T.StructField("value", T.StringType())])
    fields = [T.StructField("menus", T.ArrayType(T.ArrayType(opt)))]
    parsed = H.parse_pass(pages, "html", ["url"], H.option_fields(MENU_ID), fields)
    menus = parsed.select("url", F.posexplode("menus").alias("menu", "opts"))
    opts = menus.select("url", "menu", F.posexplode("opts").alias("opt", "o")).where(F.col("opt") >= 1)
    if max_items is not None:
        opts = opts.where(F.col("opt") <= max_items - 1)
    return opts.select(
        F.col("url").alias("menu_url"), "menu", "opt",
        strip_ws(F.col("o.text")).alias("FormNumber"), F.col("o.value").alias("value"),
    )


def form_fields(pages: DataFrame) -> DataFrame:
    """(url, fields map) of the form-detail elements found on each page."""
    ids = [f"MainContent_lbl_{name}_data" for name in FORM_FIELDS]
    fields = [T.StructField("fields", ATTR_MAP)]
    return H.parse_pass(pages, "html", ["url"], H.id_text_fields(ids), fields)


def listed_forms(pages: DataFrame, max_items: int | None = None, base: str = FORMS_BASE) -> DataFrame:
    """Menu options with the address of their form page."""
    menus = pages.where(F.col("html").contains(MENU_ID))
    return menu_options(menus, max_items).withColumn("form_url", F.concat(F.lit(base), F.col("value")))


def missing_pages(portal_pages: DataFrame) -> DataFrame:
    """Technology and form pages that cards or menus name but whose latest fetch failed or never happened."""
    pages = ok_pages(portal_pages)
    named = listed_technologies(pages).select(F.lit("technology").alias("kind"), F.col("detail_url").alias("url")).union(
        listed_forms(pages).select(F.lit("form").alias("kind"), F.col("form_url").alias("url"))
    )
    listed = named.where(F.col("url").isNotNull()).groupBy("kind", "url").agg(F.count(F.lit(1)).alias("listed"))
    newest = F.max(F.struct("fetched_at", "http_status", F.col("html").isNotNull().alias("body"))).alias("w")
    fetched = portal_pages.groupBy("url").agg(newest)
    good = F.coalesce((F.col("w.http_status") == 200) & F.col("w.body"), F.lit(False))
    return listed.join(fetched, "url", "left").where(~good).select(
        "kind", "url", "listed", F.col("w.http_status").alias("last_status"), F.col("w.fetched_at").alias("last_fetch")
    )


def report_forms(portal_pages: DataFrame, max_items: int | None = None, base: str = FORMS_BASE) -> DataFrame:
    pages = ok_pages(portal_pages)
    opts = materialize(listed_forms(pages, max_items, base))  # read twice: to find form pages and to join them
    targets = pages.join(opts.select(F.col("form_url").alias("url")).distinct(), "url", "left_semi")
    found = form_fields(targets).withColumnRenamed("url", "form_url")
    joined = opts.join(found, "form_url", "left")
    cols = [F.col("fields").getItem(f"MainContent_lbl_{n}_data").alias(n) for n in FORM_FIELDS]
    return joined.select("FormNumber", *cols)
