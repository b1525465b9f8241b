"""Portal jobs on the small tables, checked against plain-Python reads of the same markup."""

from __future__ import annotations

import html as htmllib
import re

from pyspark.sql import functions as F

from pageloom.operators import portal as P
from pageloom.sources.tables import read_table

CARD = re.compile(r'<div class="tech-card">(.*?)</div>', re.S)


def _latest_ok(rows):
    latest = {}
    for r in rows:
        if r["url"] not in latest or r["fetched_at"] > latest[r["url"]]["fetched_at"]:
            latest[r["url"]] = r
    return {u: r for u, r in latest.items() if r["http_status"] == 200 and r["html"] is not None}


def test_cards_and_patents_match_plain_python(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "portal_pages")
    pages = _latest_ok(raw.collect())
    got = {(r["page_url"], r["pos"]): r for r in P.listing_cards(P.ok_pages(raw)).collect()}
    want = {}
    for url, r in pages.items():
        if "/technologies?page=" not in url:
            continue
        for pos, body in enumerate(CARD.findall(r["html"])):
            anchors = re.findall(r'<h2><a href="([^"]*)">(.*?)</a></h2>', body, re.S)
            spans = re.findall(r"<span[^>]*>(.*?)</span>", body, re.S)
            valid = len(anchors) == 1 and len(spans) == 1
            want[(url, pos)] = (valid, htmllib.unescape(anchors[0][1]) if valid else None,
                                anchors[0][0] if valid else None, htmllib.unescape(spans[0]) if valid else None)
    assert {k: (v["valid"], v["title"], v["url"], v["short"]) for k, v in got.items()} == want

    scraped = P.technology_scrape(raw).collect()
    for row in scraped:
        detail = pages[P.TLO_BASE + "/" + row["url"].lstrip("/")]["html"]
        issued = re.findall(r'<dd class="us_patent_issued">(.*?)</dd>', detail, re.S)
        links = [(htmllib.unescape(t), h) for block in issued for h, t in re.findall(r'<a href="([^"]*)">(.*?)</a>', block, re.S)]
        assert [(p["name"], p["url"]) for p in row["patents"]] == links
    assert scraped, "some listed technologies have issued patents"


def test_form_rows_one_per_option(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "portal_pages")
    pages = _latest_ok(raw.collect())
    n_options = 0
    for url, r in pages.items():
        for sel in re.findall(r'<select[^>]*id="MainContent_ddl_ReportForms"[^>]*>(.*?)</select>', r["html"], re.S):
            n_options += max(0, len(re.findall(r"<option", sel)) - 1)
    forms = P.report_forms(raw)
    assert forms.count() == n_options
    assert forms.where(F.col("FormNumber").isNull()).count() == 0
