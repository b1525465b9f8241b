"""Page-record extraction on small pages built here (all page content is made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

from pageloom.operators import html as H
from pageloom.operators import records as R
from pageloom.sources.record_store import RecordStore
from pageloom.sources.tables import PAGE_FILES


def _files(spark, rows):
    return spark.createDataFrame(rows, PAGE_FILES)


def _one(spark, html, path="b/7_raw_html.txt"):
    df = _files(spark, [(path, "http://x.example.com/", dt.datetime(2026, 1, 5), html)])
    return R.extract_records(df).collect()[0]


def test_div_text_first_and_p_inside_counts_twice(spark):
    r = _one(spark, '<p>One</p><div class="x text"><p>Two</p></div>')
    assert r["text"] == "two one two"


def test_unclosed_p_closed_by_next_p(spark):
    assert _one(spark, "<p><b>One<br><p>Two</p>")["text"] == "one two"


def test_script_content_and_entities(spark):
    assert _one(spark, '<script>t="<p>x</p>"</script><p>A &amp; B')["text"] == "a  b"


def test_list_text_outside_paragraphs_ignored(spark):
    assert _one(spark, "<ul><li>One</li></ul>")["text"] == ""


def test_cleaning_keeps_double_spaces_and_survivors(spark):
    r = _one(spark, "<p>Top 10 tips!</p><p>A-B</p>")
    assert r["text"] == "top  tips! ab"


def test_block_start_closes_paragraph(spark):
    r = _one(spark, "<p>Intro<div>inside div</div>after</p>")
    assert r["text"] == "intro"


def test_titles(spark):
    assert _one(spark, "<title> Hi, 2 </title>")["title"] == ["Hi, 2"]
    assert _one(spark, "<p>no title</p>")["title"] == [""]
    assert _one(spark, "<title></title>")["title"] == [""]
    assert _one(spark, "<title> </title>")["title"] == []
    assert _one(spark, "<title>é</title>")["title"] == []


def test_links_and_images(spark):
    r = _one(spark, '<a href="/é"></a><a></a><a href=""></a><a href="/"></a><!-- <a href="/c"></a> -->'
                    '<img src="é.png"><img>')
    assert r["links"] == ["/", "/"]
    assert r["images"] == ["é.png"]


def test_ids_buckets_and_cut_off_pages(spark):
    df = _files(spark, [
        ("/data/crawl/3/0042_raw_html.txt", None, None, "<html><p>cut off <b>here"),
        ("1/77_RAW_HTML.TXT", "u", None, ""),
    ])
    rows = {r["id"]: r for r in R.extract_records(df).collect()}
    assert rows["0042"]["bucket"] == "3" and rows["0042"]["text"] == "cut off here"
    assert rows["77"]["bucket"] == "1" and rows["77"]["text"] == "" and rows["77"]["title"] == [""]


def test_selection_by_bucket_and_section(spark):
    df = _files(spark, [(f"{b}/{i}_raw_html.txt", None, None, "<p>x</p>") for b in (0, 1) for i in (11, 21)])
    got = sorted((r["bucket"], r["id"]) for r in R.extract_records(df, buckets=[0], sections=[1]).collect())
    assert got == [("0", "11")]


T1, T2 = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
BATCH = [
    ("0/5_raw_html.txt", "http://a.example.com/", T1, "<p>old</p>"),
    ("0/5_raw_html.txt", "http://a.example.com/", T2, "<p>new</p>"),
    ("0/5_raw_html.txt", "http://a.example.com/", T2, "<p>new</p>"),  # exact repeat
    ("3/5_raw_html.txt", "http://a.example.com/", None, "<p>no time</p>"),
    ("1/6_raw_html.txt", None, T1, "<p>aaa</p>"),
    ("2/6_raw_html.txt", None, T1, "<p>zzz</p>"),  # tie on time: greatest html wins
]


def _current(rows):
    return {r["id"]: r for r in rows}


def test_current_records_pick_latest_and_count_versions(spark):
    cur = _current(R.current_records(_files(spark, BATCH), with_versions=True).collect())
    assert cur["5"]["text"] == "new" and cur["5"]["versions"] == 3
    assert cur["6"]["text"] == "zzz" and cur["6"]["path"] == "2/6_raw_html.txt" and cur["6"]["versions"] == 2


def test_store_merge_any_batching_and_replay(spark, scratch):
    direct = _current(R.current_records(_files(spark, BATCH), with_versions=True).collect())
    store = RecordStore(spark, scratch)
    for row in reversed(BATCH):
        store.merge(_files(spark, [row]))
    store.merge(_files(spark, BATCH[:2]))  # a replayed batch changes nothing
    merged = _current(store.read().collect())
    assert merged.keys() == direct.keys()
    for k in direct:
        for c in ("path", "fetched_at", "url", "text", "title", "links", "images", "versions"):
            assert merged[k][c] == direct[k][c], (k, c)


def test_selector_matching():
    doc = H.parse_document(
        '<div class="tech-card"><h2><a href="/t/a">A</a></h2><span>s</span></div>'
        '<div class="tech-card"><h2><b><a href="/t/b">B</a></b></h2></div>'
    )
    assert [e.attrs["href"] for e in H.select(doc, "div.tech-card h2 > a")] == ["/t/a"]
    assert [e.attrs["href"] for e in H.select(doc, "div.tech-card a")] == ["/t/a", "/t/b"]
    assert len(H.select(doc, "DIV.tech-card")) == 2
    assert H.select(doc, "div.Tech-card") == []


def test_page_cut_off_inside_a_tag_drops_the_unfinished_tag(spark):
    assert _one(spark, "<p>hello <b cla")["text"] == "hello"
    assert _one(spark, "<p>hello <!-- never closed <a href=x>")["links"] == []


def test_replay_after_a_merge_that_crashed_half_way(spark, scratch):
    import os
    import shutil

    whole, crashed = RecordStore(spark, f"{scratch}/whole"), RecordStore(spark, f"{scratch}/crashed")
    whole.merge(_files(spark, BATCH))
    want = sorted(map(str, whole.read().collect()))
    files = sorted(f for f in os.listdir(whole.root) if f.endswith(".parquet"))
    assert len(files) > 1
    # one file was moved into place, another finished but not committed; the next write to the folder takes it along
    os.makedirs(f"{crashed.root}/_temporary/0/task_1")
    shutil.copy(f"{whole.root}/{files[0]}", crashed.root)
    shutil.copy(f"{whole.root}/{files[-1]}", f"{crashed.root}/_temporary/0/task_1")
    crashed.merge(_files(spark, BATCH))
    assert sorted(map(str, crashed.read().collect())) == want
    crashed.merge(_files(spark, BATCH[:1]))
    assert sorted(map(str, crashed.read().collect())) == want


def test_merging_leaves_stored_files_alone_and_a_copy_drops_outdated_records(spark, scratch):
    import os

    store = RecordStore(spark, f"{scratch}/table")
    store.merge(_files(spark, BATCH[:1]))
    files = {f.path: f.stat().st_mtime_ns for f in os.scandir(store.root) if f.name.endswith(".parquet")}
    store.merge(_files(spark, BATCH[1:]))
    assert all(os.stat(path).st_mtime_ns == time for path, time in files.items())
    copy = store.copy_current(f"{scratch}/copy")
    assert sorted(map(str, copy.read().collect())) == sorted(map(str, store.read().collect()))
    texts = lambda s: {r["text"] for r in spark.read.parquet(s.root).collect()}
    assert "old" in texts(store) and "old" not in texts(copy)


def test_jobs_read_a_stored_records_table_without_parsing(spark, data_root, scratch):
    from pageloom.plans import common as C
    from pageloom.plans import pages

    d = f"{data_root}/sf0.001"
    jobs = (pages.page_link_table, pages.tfidf_terms, C.labelled_records)
    parsed = [sorted(map(str, job(spark, d).collect())) for job in jobs]
    pages.page_records_upsert(spark, d, table_dir=f"{scratch}/table")
    spark.conf.set(C.RECORDS_TABLE, f"{scratch}/table")
    try:
        assert "MapInArrow" not in pages.page_link_table(spark, d)._jdf.queryExecution().toString()
        assert [sorted(map(str, job(spark, d).collect())) for job in jobs] == parsed
    finally:
        spark.conf.unset(C.RECORDS_TABLE)


def test_counts_labels_and_addresses_follow_the_stored_records(spark, data_root, scratch):
    from pageloom.plans import common as C
    from pageloom.plans import pages

    d, day = f"{data_root}/sf0.001", dt.datetime(2026, 1, 5)
    labelled = sorted(r["id"] for r in C.deduped_labels(spark, d).where("in_pages").collect())
    rows = [(f"9/{labelled[0]}_raw_html.txt", "http://a.example/", day, "<p>timber roof</p>"), ("9/none7_raw_html.txt", None, day, "<p>timber wall</p>")]
    store = RecordStore(spark, f"{scratch}/two")
    store.merge(_files(spark, rows))
    urls = {r["path"]: r["url"] for r in store.current().collect()}
    spark.conf.set(C.RECORDS_TABLE, store.root)
    try:
        weights = {r["term"]: r["idf"] for r in pages.tfidf_terms(spark, d).select("term", "idf").distinct().collect()}
        assert weights["timber"] == 0 and abs(weights["roof"] - math.log(2)) < 1e-9
        assert urls == {r[0]: r[1] for r in rows}
        assert sorted(r["url"] or "" for r in C.current_urls(spark, d).collect()) == ["", "http://a.example/"]
        assert [r["id"] for r in C.deduped_labels(spark, d).where("in_pages").collect()] == [labelled[0]]
    finally:
        spark.conf.unset(C.RECORDS_TABLE)
