"""Jobs over a few made-up pages, labels and scores, each with the rows worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from pageloom.plans import labels, links, models, pages, portal, reports
from pageloom.sources.tables import SCHEMAS, table_path

SITE = "www.site.example.com"
PAGE_FILES = [
    ("/data/crawl/0/1_raw_html.txt", f"http://{SITE}/a", datetime(2026, 1, 31, 23, 59),
     '<html lang=" fr-CA"><p>Café – Été 5</p><a href="http://ads.example.net/x">x</a><a href="/b">b</a><img src="i.png"></html>'),
    ("1/1_raw_html.txt", "http://old.example.com/", datetime(2026, 1, 1), "<p>old"),
    ("0/2_raw_html.txt", f"http://{SITE}/b", datetime(2026, 2, 1),
     '<p>plain words here</p><a href="http://ads.example.net/y">y</a><a href="http://other.example.org/">o</a>'),
    ("1/3_raw_html.txt", None, None, ""),
    ("1/4_raw_html.txt", "https://lone.example.org/", datetime(2026, 2, 5), "<p>alone"),
]
PAGE_LABELS = [(f"{i}_raw_html.txt", label) for i, label in (("1", "1"), ("2", "0"), ("3", "0"), ("9", "1"))]
PAGE_SCORES = [("r", i, s, p, datetime(2026, 3, 1)) for i, s, p in (("1", 0.2, 0.0), ("2", 0.9, 1.0), ("3", 0.1, 0.0), ("9", 0.8, 1.0))]
TLO, FORMS = "https://tlo.example.edu", "https://reports.example.gov/forms"
CARD = '<div class="tech-card"><h2><a href="technologies/{0}">{0}</a></h2><span>short</span></div>'
DAY = [datetime(2026, 1, d) for d in range(1, 4)]
PORTAL_PAGES = [
    (f"{TLO}/technologies?page=1&set=1", DAY[0], 200, "".join(map(CARD.format, "aabc"))),
    (f"{TLO}/technologies/a", DAY[0], 200, "<p>good once"),
    (f"{TLO}/technologies/a", DAY[1], 404, "<p>gone"),
    (f"{TLO}/technologies/c", DAY[0], 500, None),
    (f"{TLO}/technologies/c", DAY[1], 200, "<p>good now"),
    (f"{FORMS}/index.aspx?panel=1", DAY[0], 200,
     '<select id="MainContent_ddl_ReportForms"><option>choose</option><option value="F_1">F 1</option></select>'),
    (f"{FORMS}/detail.aspx?form=X", DAY[2], 500, None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "page_files": PAGE_FILES, "page_labels": PAGE_LABELS, "page_scores": PAGE_SCORES, "portal_pages": PORTAL_PAGES,
        "domain_rules": [("default", "block", " .Example.net")],
    }
    for name, given in rows.items():
        spark.createDataFrame(given, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def rows(df) -> set[tuple]:
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_sponsored_share_by_bucket(spark, tables):
    assert rows(reports.sponsored_share_by_bucket(spark, tables)) == {
        ("0", "1", 1, 1, 1, 1.0), ("0", "2", 1, 1, 0, 0.0), ("1", "1", 1, 1, 1, 1.0), ("1", "3", 1, 1, 0, 0.0),
        ("1", "4", 1, 0, 0, None),
    }


def test_label_drift_by_month(spark, tables):
    assert rows(reports.label_drift_by_month(spark, tables)) == {
        (date(2026, 1, 1), 1, 1, 1.0), (date(2026, 2, 1), 1, 0, 0.0), (None, 1, 0, 0.0),
    }


def test_ad_host_candidates(spark, tables):
    assert rows(reports.ad_host_candidates(spark, tables)) == {
        ("ads.example.net", 2, 1, 0.5, 1.0, True), ("other.example.org", 1, 0, 0.0, 0.0, False),
    }


def test_model_errors_by_site(spark, tables):
    assert rows(reports.model_errors_by_site(spark, tables, "r")) == {(SITE, 2, 1, 1, 1, 1.0), (None, 2, 1, 0, 0, 0.0)}


def test_accented_page_text(spark, tables):
    found = {r["id"]: r for r in pages.accented_page_text(spark, tables).collect()}
    assert found["1"][1:] == ("fr", "café été ", ["café", "été"])
    assert found["3"][1:] == ("", "", [])
    plain = {r["id"]: r["text"] for r in pages.accented_page_text(spark, tables, ["FR"]).collect()}
    assert plain["1"] == "caf t "


def test_missing_portal_pages(spark, tables):
    assert rows(portal.portal_refetch_list(spark, tables)) == {
        ("technology", f"{TLO}/technologies/a", 2, 404, DAY[1]), ("technology", f"{TLO}/technologies/b", 1, None, None),
        ("form", f"{FORMS}/detail.aspx?form=F_1", 1, None, None),
    }


def test_join_and_lookup(spark, tables):
    joined = sorted((r["id"], r["label"]) for r in labels.join_labels(spark, tables).collect())
    assert joined == [("1", 1.0), ("1", 1.0), ("2", 0.0), ("3", 0.0)]
    assert [r["id"] for r in pages.first_rows(spark, tables, 2).collect()] == ["1", "2"]
    found = pages.page_lookup_by_id(spark, tables, 1).collect()
    assert [(r["id"], r["path"], r["images"]) for r in found] == [("1", PAGE_FILES[0][0], ["i.png"])]


def test_site_page_profile(spark, tables):
    assert rows(pages.site_page_profile(spark, tables)) == {
        (SITE, 2, 2, 1, 0.5, 2.0, 0.5, 2.5), (None, 1, 1, 0, 0.0, 0.0, 0.0, 0.0), ("lone.example.org", 1, 0, 0, None, 0.0, 0.0, 1.0),
    }


def test_links_by_label_and_site(spark, tables):
    assert rows(links.third_party_share_by_label(spark, tables)) == {(1.0, 1, 2, 1, 1.0, 0.5, 1), (0.0, 1, 2, 2, 2.0, 1.0, 1)}
    assert rows(links.approx_link_host_count(spark, tables)) == {(SITE, 3)}


def test_text_length_quantiles(spark, tables):
    assert rows(labels.approx_text_length_quantiles(spark, tables)) == {(1.0, 1, 2, 2, 2), (0.0, 2, 0, 3, 3), (None, 3, 2, 3, 3)}


def test_sql_functions_count_and_append(spark, tables):
    found = {r["id"]: r for r in models.sql_functions(spark, tables).collect()}
    assert (found["1"]["links_cnt"], found["1"]["images_cnt"], found["1"]["features"][-2:]) == (2, 1, [2.0, 1.0])


def test_missing_model_is_an_error(spark, tables, scratch):
    with pytest.raises(FileNotFoundError):
        models.tuned_model_scoring(spark, tables, model_dir=os.path.join(scratch, "none"))


def test_records_from_folder(spark, scratch):
    files = {"0/12_raw_html.txt": "<p>a\r\nb</p>", "0/2_raw_html.txt": "", "1/13_raw_html.txt": "<p>é", "1/notes.txt": "<p>no"}
    for name, html in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w", newline="", encoding="utf-8") as f:
            f.write(html)
    found = rows(pages.records_from_folder(spark, scratch).select("bucket", "id", "html", "text", "title"))
    assert found == {("0", "12", "<p>a\r\nb</p>", "a b", ("",)), ("0", "2", "", "", ("",)), ("1", "13", "<p>é", "", ("",))}
    chosen = pages.records_from_folder(spark, scratch, buckets=[0], prefixes=[1]).select("id")
    assert rows(chosen) == {("12",)}
    assert pages.records_from_folder(spark, scratch, buckets=[7]).count() == 0
