"""Link rules, host lists and binary metrics on small inputs built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pageloom.operators import links as LK
from pageloom.operators import metrics as M
from tests.helpers import url_parts


def test_url_parts():
    base = "https://www.a.com:8443/dir/page.html"
    assert url_parts("../x y/é", base) == ("https", "www.a.com", "www.a.com", 8443, "/x%20y/%C3%A9")
    assert url_parts("//cdn.b.org/p?q=1", base) == ("https", "cdn.b.org", "cdn.b.org", 443, "/p")
    assert url_parts("HTTP://Intra:81", None) == ("http", "intra", "intra.local", 81, "/")
    assert url_parts("mailto:x@a.com", base) == (None,) * 5
    assert url_parts("javascript:void(0)", base) == (None,) * 5
    assert url_parts("/rel", None) == (None,) * 5
    assert url_parts("http://h/%7ea", None)[4] == "/%7Ea"


def test_third_party_reach(spark):
    df = spark.createDataFrame(
        [("www.a.com", "m.a.com"), ("www.a.com", "a.com"), ("www.a.com", "x.a.com.b.org"), ("www.a.com", "www.a.com"),
         ("a.com", "a.com"), ("a.com", "x.a.com"), ("10.0.0.1", "10.0.0.1")],
        "p string, h string",
    )
    got = [r[0] for r in df.select(LK.is_first_party(F.col("h"), F.col("p"))).collect()]
    assert got == [True, False, False, True, True, False, True]


def test_filter_domains_suffix_exact_and_allow(spark):
    rules = spark.createDataFrame(
        [("p", "block", " .A.com "), ("p", "block", "1.2.3.4"), ("q", "allow", "ok.org"), ("q", "block", "ok.org")],
        "policy string, action string, rule string",
    )
    hosts = spark.createDataFrame([("x.a.com",), ("a.com",), ("xa.com",), ("1.2.3.4",), ("ok.org",), (None,)], "host string")
    p = {r["host"]: (r["blocked"], r["allowed"], r["kept"]) for r in LK.filter_domains(hosts, rules, "p").collect()}
    assert p == {"x.a.com": (True, True, False), "a.com": (False, True, True), "xa.com": (False, True, True),
                 "1.2.3.4": (True, True, False), "ok.org": (False, True, True)}
    q = {r["host"]: r["kept"] for r in LK.filter_domains(hosts, rules, "q").collect()}
    assert q["ok.org"] is False and q["a.com"] is False  # block wins; not on the allow list


@pytest.fixture()
def eight(spark):
    y = [0, 0, 1, 1, 0, 1, 0, 1]
    p = [0, 0, 1, 1, 0, 0, 0, 1]
    return spark.createDataFrame([("r", str(i), float(a), float(b), float(b)) for i, (a, b) in enumerate(zip(y, p))],
                                 "run_name string, id string, y double, s double, p double")


def test_decision_metrics(eight):
    r = M.decision_metrics(M.confusion_counts(eight)).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (3, 0, 1, 4)
    assert r["accuracy"] == 0.875 and r["hamming_loss"] == 0.125
    assert r["precision"] == 1.0 and r["recall"] == 0.75 and abs(r["f1"] - 6 / 7) < 1e-12
    assert r["jaccard"] == 0.75


def test_curve_areas(eight):
    r = M.curve_areas(M.threshold_curve(eight)).first()
    assert abs(r["area_under_pr"] - 0.9375) < 1e-12
    assert abs(r["average_precision"] - 0.875) < 1e-12
    assert abs(r["area_under_roc"] - 0.875) < 1e-12


def test_curve_areas_match_brute_force_with_many_buckets(spark):
    import random

    rnd = random.Random(7)
    rows = [("r", str(i), float(rnd.random() < 0.3), round(rnd.random(), 2), 0.0) for i in range(400)]
    df = spark.createDataFrame(rows, "run_name string, id string, y double, s double, p double")
    got = M.curve_areas(M.threshold_curve(df)).first()
    pos = [s for _, _, y, s, _ in rows if y == 1]
    neg = [s for _, _, y, s, _ in rows if y == 0]
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(got["area_under_roc"] - auc) < 1e-9
    # average precision by walking distinct thresholds in descending order
    ap, tp, fp = 0.0, 0, 0
    for t in sorted({s for *_, s, _ in rows}, reverse=True):
        d = [y for _, _, y, s, _ in rows if s == t]
        tp += sum(d)
        fp += len(d) - sum(d)
        ap += sum(d) / len(pos) * tp / (tp + fp)
    assert abs(got["average_precision"] - ap) < 1e-9


def test_no_positive_gives_nulls(spark):
    df = spark.createDataFrame([("r", "1", 0.0, 0.4, 0.0)], "run_name string, id string, y double, s double, p double")
    r = M.curve_areas(M.threshold_curve(df)).first()
    assert r["area_under_pr"] is None and r["area_under_roc"] is None
