"""Portal scraping, CSV round trip and the digit network on small inputs built here.

All page content below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from pageloom.operators import portal as P
from pageloom.operators import vectors as V
from pageloom.sources import files as IO
from pageloom.sources.tables import NET_WEIGHTS, PORTAL_PAGES

T0, T1 = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
LISTING = (
    '<div class="tech-card"><h2><a href="technologies/alpha-one">Alpha &amp; Co</a></h2><span> Sum A </span></div>'
    '<div class="tech-card"><h2><a href="/technologies/beta-two">Beta</a></h2><span>B1</span><span>B2</span></div>'
    '<div class="tech-card"><h2>No link</h2><span>C</span></div>'
    '<div class="tech-card"><h2><a href="/technologies/gamma-three">Gamma</a></h2><span>G</span></div>'
)
DETAIL_A_OLD = '<dl><dd class="us_patent_issued"><a href="/p/1">US 1</a></dd></dl>'
DETAIL_A = ('<dl><dd class="us_patent_issued"><a href="/p/1">US 1</a><a href="/p/2">US 2</a></dd>'
            '<dd class="us_patent_pending"><a href="/p/3">pending</a></dd></dl>')
DETAIL_G = '<dl><dd class="us_patent_pending"><a href="/p/9">pending</a></dd></dl>'
MENU = ('<select id="MainContent_ddl_ReportForms"><option>Choose</option>'
        '<option value="FR_1"> FR 1 </option><option value="FR_2">FR 2</option></select>')
FORM1 = ('<span id="MainContent_lbl_Description_data">Line one<br>line "two", caf&eacute;</span>'
         '<span id="MainContent_lbl_OMB_data">  </span>')


def _pages(spark):
    rows = [
        ("https://tlo.example.edu/technologies?page=1&set=a", T0, 200, LISTING),
        ("https://tlo.example.edu/technologies/alpha-one", T0, 200, DETAIL_A_OLD),
        ("https://tlo.example.edu/technologies/alpha-one", T1, 200, DETAIL_A),
        ("https://tlo.example.edu/technologies/gamma-three", T0, 200, DETAIL_G),
        ("https://reports.example.gov/forms/index.aspx?panel=1", T0, 200, MENU),
        ("https://reports.example.gov/forms/detail.aspx?form=FR_1", T0, 200, FORM1),
        ("https://reports.example.gov/forms/detail.aspx?form=FR_2", T0, 500, None),
    ]
    return spark.createDataFrame(rows, PORTAL_PAGES)


def test_listing_cards_flag_invalid(spark):
    cards = P.listing_cards(P.ok_pages(_pages(spark))).orderBy("pos").collect()
    assert [c["valid"] for c in cards] == [True, False, False, True]
    assert (cards[0]["title"], cards[0]["url"], cards[0]["short"]) == ("Alpha & Co", "technologies/alpha-one", " Sum A ")
    assert cards[1]["title"] is None


def test_technology_scrape_follows_latest_detail(spark):
    rows = P.technology_scrape(_pages(spark)).collect()
    assert len(rows) == 1
    assert rows[0]["title"] == "Alpha & Co"
    assert [(p["name"], p["url"]) for p in rows[0]["patents"]] == [("US 1", "/p/1"), ("US 2", "/p/2")]


def test_report_forms_and_csv_round_trip(spark, scratch):
    forms = P.report_forms(_pages(spark)).orderBy("FormNumber").collect()
    assert [f["FormNumber"] for f in forms] == ["FR 1", "FR 2"]
    assert forms[0]["Description"] == 'Line one\nline "two", café'
    assert forms[0]["OMB"] == "" and forms[0]["Background"] is None
    assert all(forms[1][c] is None for c in P.FORM_FIELDS)
    capped = P.report_forms(_pages(spark), max_items=2).collect()
    assert [f["FormNumber"] for f in capped] == ["FR 1"]
    out = f"{scratch}/forms"
    IO.write_csv(P.report_forms(_pages(spark)), out, ["FormNumber", *P.FORM_FIELDS])
    back = {r["FormNumber"]: r for r in IO.read_csv(spark, out).collect()}
    assert back["FR 1"]["Description"] == 'Line one\nline "two", café'
    assert back["FR 1"]["OMB"] is None and back["FR 2"]["Description"] is None


def test_find_and_links_matching(spark):
    pages = P.ok_pages(_pages(spark))
    found = P.find_elements(pages, "DD", {"class": "us_patent_issued"}).collect()
    assert len(found) == 1 and found[0]["attrs"]["class"] == "us_patent_issued"
    hits = P.links_matching(pages, "technologies/[a-z]+-.*").where(F.col("url").contains("page=1")).orderBy("pos").collect()
    assert [h["href"] for h in hits] == ["technologies/alpha-one", "/technologies/beta-two", "/technologies/gamma-three"]


def _as_float32(a):
    """Weights are stored as float; round the reference copy the same way."""
    return a.astype(np.float32).astype(np.float64)


def _net(spark, rng):
    w1, b1 = rng.normal(0, 0.05, (64, 784)), rng.normal(0, 0.1, 64)
    v, c = rng.normal(0, 0.3, (10, 64)), rng.normal(0, 0.1, 10)
    rows = [("fc1", u, [float(x) for x in w1[u]], float(b1[u])) for u in range(64)]
    rows += [("logits", k, [float(x) for x in v[k]], float(c[k])) for k in range(10)]
    df = spark.createDataFrame(rows, NET_WEIGHTS)
    return df, tuple(_as_float32(a) for a in (w1, b1, v, c))


def test_forward_pass_matches_plain_loop(spark):
    rng = np.random.default_rng(3)
    weights, (w1, b1, v, c) = _net(spark, rng)
    imgs = rng.integers(0, 256, (5, 784)) / 255.0
    df = spark.createDataFrame([(i, [float(x) for x in imgs[i]], i % 10, "test") for i in range(5)],
                               "digit_id bigint, pixels array<float>, label int, subset string")
    got = {r["digit_id"]: r["values"] for r in V.forward_pass(spark, df, weights, "logits").collect()}
    for i in range(5):
        x = imgs[i].astype(np.float32).astype(np.float64)
        h = [max(0.0, sum(w1[u][j] * x[j] for j in range(784)) + b1[u]) for u in range(64)]
        z = [sum(v[k][u] * h[u] for u in range(64)) + c[k] for k in range(10)]
        assert np.allclose(got[i], z, rtol=1e-6, atol=1e-6)
    m = V.softmax_metrics(V.forward_pass(spark, df, weights, "logits")).first()
    zs = np.array([got[i] for i in range(5)])
    lse = np.log(np.exp(zs - zs.max(1, keepdims=True)).sum(1)) + zs.max(1)
    assert abs(m["mean_xent"] - float(np.mean(lse - zs[np.arange(5), np.arange(5) % 10]))) < 1e-9


def test_scale_rows_and_one_hot(spark):
    df = spark.createDataFrame([(1, [2.0, 4.0, 6.0], 3), (2, [3.0, 3.0], 0)], "digit_id bigint, pixels array<float>, label int")
    got = {r["digit_id"]: r["values"] for r in V.scale_rows(df, invert=False).collect()}
    assert got == {1: [0.0, 0.5, 1.0], 2: [0.0, 0.0]}
    inv = {r["digit_id"]: r["values"] for r in V.scale_rows(df, invert=True, to_bytes=True).collect()}
    assert inv[1] == [255.0, 127.0, 0.0]
    oh = {r["digit_id"]: r["one_hot"] for r in V.one_hot(df).collect()}
    assert oh[1] == [0.0] * 3 + [1.0] + [0.0] * 6


def test_categorical_slots(spark):
    df = spark.createDataFrame([([0.0, 1.0, 0.5],), ([1.0, 1.0, 0.25],), ([0.0, 1.0, 0.75],)], "pixels array<float>")
    got = {r["slot"]: (r["n_distinct"], r["categorical"], r["categories"]) for r in V.categorical_slots(df, 2).collect()}
    assert got == {0: (2, True, [0.0, 1.0]), 1: (1, True, [1.0]), 2: (3, False, None)}
