"""Link jobs on the small tables, checked against plain-Python versions of the same rules."""

from __future__ import annotations

import re

import pytest

from pageloom.operators import links as LK
from pageloom.operators import records as R
from pageloom.sources.tables import read_table
from tests.helpers import url_parts


def _host_name(h):
    return bool(h) and not h.startswith(".") and not h.endswith(".") and not re.search(r"\.[0-9]+$", h)


def _reach(p):
    if _host_name(p) and "." in p:
        b = p.split(".", 1)[1]
        if "." in b or b == "local":
            return "." + b
    return p


def test_links_resolve_as_urllib_does(spark):
    # made-up addresses with all that can be odd about them
    hrefs = ["/x", "/x?q=1#f", "//cdn.b.org/p", "../x", "x y", "/é", "/a/./b", "/a/../b", "HTTP://Foo.COM:81/A", "x/", "a//b", "./",
             "http://h/%7ea", "http://h", "http://h:99999/", "http://h:/x", "mailto:x", "", "/", "http://10.0.0.1/x", ".", "..", "../..",
             "http://intra/x", "/x\ty", "http://user@h/x", "/.well-known/x", "http://h./x", "../../../x/..", "a/b/../../c", "?q", "#f",
             " /lead", "http:x", "http:/x", "http:///x", "https:x", "//h", "//:80/", "http://[::1]:8080/x", "http://[x]/", "http://[::1/", "x;a=1",
             "x;", "/a;b/c", ";p", "a/..;p", "http://h/a/../b", "http://h/a/..;", "/😀/x", "/%e9%zz%", "/a|b<c>", "http://é.com/ü", "http://h:8o/",
             "http://a@b@c:1/", "http://h:0080", "http://h\u2100x/", "javascript:void(0)", "1http://h/x", "/a\\b", "/x\u2028y", "http://u:p@h:5/", None]
    bases = [None, "", "https://www.a.com:8443/dir/p.html", "http://a.com", "http://a.com/", "http://a.com/b/c/", "HTTPS://UP.example.COM/é?q=/z",
             "http://a.com/x;y/z;k", "mailto:me", "ftp://f.org/d/e", "http://h:99999/x", "/no/host", "http://a.com//b//c"]
    df = spark.createDataFrame([(b, h) for h in hrefs for b in bases], "url string, href string")
    parts = df.select("url", "href", LK.link_parts_column(df.href, df.url).alias("p"))
    assert "Python" not in parts._jdf.queryExecution().executedPlan().toString()
    wrong = []
    for r in parts.select("url", "href", "p.*").collect():
        if tuple(r)[2:] != url_parts(r["href"], r["url"]):
            wrong.append((r["url"], r["href"], tuple(r)[2:], url_parts(r["href"], r["url"])))
    assert not wrong, wrong
    for r in df.select("href", LK.page_host(df.href).alias("h")).distinct().collect():
        assert r["h"] == url_parts(r["href"], None)[1], r["href"]


def _first_party(h, p):
    r = _reach(p)
    return h == r or (_host_name(h) and r.startswith(".") and len(h) > len(r) and h.endswith(r) and _host_name(r[1:]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_jobs_match_plain_python(spark, data_root, folder):
    pf = read_table(spark, f"{data_root}/{folder}", "page_files")
    recs = R.current_records(pf).persist()
    pages = recs.select("id", "url", "links").collect()
    parts = {(r["id"], r["pos"]): tuple(r)[3:] for r in LK.link_parts(recs).collect()}
    want_parts = {(p["id"], i): url_parts(h, p["url"]) for p in pages for i, h in enumerate(p["links"])}
    assert parts == want_parts
    got = {r["id"]: (r["host"], r["links"], r["third_party"]) for r in LK.third_party_links(recs).collect()}
    want = {}
    for p in pages:
        if p["url"] is None:
            continue
        host = url_parts(p["url"], None)[1]
        hs = [url_parts(h, p["url"])[1] for h in p["links"]]
        hs = [h for h in hs if h is not None]
        want[p["id"]] = (host, len(hs), sum(1 for h in hs if host is None or not _first_party(h, host)))
    assert got == want
    recs.unpersist()
