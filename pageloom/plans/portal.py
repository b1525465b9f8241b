"""Jobs over fetched portal pages: element finding, listing and detail scrapes, report forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.operators import portal as P
from pageloom.session import materialize, new_output_dir
from pageloom.sources import files as IO
from pageloom.sources.tables import read_table

FORM_COLUMNS = ["FormNumber", *P.FORM_FIELDS]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ok_pages(read_table(spark, data_dir, "portal_pages"))


def find_elements(spark: SparkSession, data_dir: str, tag: str = "div", attrs: dict | None = None, first: bool = False) -> DataFrame:
    """Elements of the latest good portal pages matched by tag and attribute values (all or first per page)."""
    return P.find_elements(_pages(spark, data_dir), tag, attrs if attrs is not None else {"class": "tech-card"}, first)


def select_elements(spark: SparkSession, data_dir: str, selector: str = "div.tech-card h2 > a") -> DataFrame:
    """Elements of the latest good portal pages matched by a CSS selector, each once, in document order."""
    return P.select_elements(_pages(spark, data_dir), selector)


def links_matching(spark: SparkSession, data_dir: str, pattern: str = "technologies/[a-z]+-.*") -> DataFrame:
    """Elements of any tag whose href contains a match of a regular expression."""
    return P.links_matching(_pages(spark, data_dir), pattern)


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per technology card of listing pages, malformed cards flagged instead of failing."""
    return P.listing_cards(_pages(spark, data_dir))


def technology_listing_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed technologies joined to the issued patents of their detail pages; those without patents left out."""
    return P.technology_scrape(read_table(spark, data_dir, "portal_pages"))


def portal_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technology and form pages to fetch next: named by a listing or menu, but missing or failed in the store."""
    return P.missing_pages(read_table(spark, data_dir, "portal_pages"))


def report_forms_scrape(spark: SparkSession, data_dir: str, max_items: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Form rows written as CSV (header, nulls empty, RFC 4180 quoting); returns the rows written."""
    forms = materialize(P.report_forms(read_table(spark, data_dir, "portal_pages"), max_items))
    out = out_dir or new_output_dir(spark, "report_forms_csv")
    IO.write_csv(forms, out, FORM_COLUMNS)
    return forms.select(*FORM_COLUMNS)


def scan_forms_csv(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Read a forms CSV back with its header, quoted multi-line values and inferred types."""
    path = csv_dir
    if path is None:
        path = new_output_dir(spark, "report_forms_csv")
        report_forms_scrape(spark, data_dir, out_dir=path)
    return IO.read_csv(spark, path)
