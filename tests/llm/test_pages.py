"""Archives and page text on small pages made up for the tests."""

from __future__ import annotations

import hashlib
import random
import io
import zipfile

import pytest

from pageloom.llm.files import file_system
from pageloom.llm import site_tree, warc_zip

SCHEMA = "page_id long, url string, html string, digest string, host string"


@pytest.fixture()
def pages(spark):
    long = "<p>same é</p>" * 20
    rows = [(3, "http://a.example/\n", long), (1, None, long), (2, "http://b.example/", long), (4, "x", None), (5, "x", ""),
            (6, "x", "short"), (7, "x", "short"), (8, "x", "WARC/1.1\r\n\r\n" * 50_000), (1, None, long)]
    return spark.createDataFrame([(*r, "d", "h") for r in rows], SCHEMA)


def test_archives_give_back_every_payload(spark, pages, scratch):
    got = warc_zip.archive_round_trip(spark, pages, f"file://{scratch}/archive").collect()
    source = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    assert sorted(int(r["page_id"]) for r in got) == [1, 1, 2, 3, 4, 5, 6, 7, 8]
    for r in got:
        data = source[int(r["page_id"])]
        assert r["payload_bytes"] == len(data) and r["payload_digest"] == hashlib.sha256(data).hexdigest()
        again = int(r["page_id"]) in (2, 3)
        assert r["record_type"] == ("revisit" if again else "response") and r["refers_to"] == ("1" if again else None)
        assert r["payload"] is None if again else bytes(r["payload"]) == data
    assert warc_zip.archive_round_trip(spark, pages.limit(0), f"file://{scratch}/none").count() == 0


def test_archives_hold_every_payload_of_a_repeated_id(spark, scratch):
    texts = ["first " * 40, "second " * 40, "third " * 40]
    rows = [(1, texts[0]), (2, texts[1]), (5, texts[0]), (5, texts[1]), (5, texts[2])]
    frame = spark.createDataFrame([(i, "u", t, "d", "h") for i, t in rows], SCHEMA)
    got = warc_zip.archive_round_trip(spark, frame, f"file://{scratch}/repeated").collect()
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in texts]
    want = [("1", digest[0], None), ("2", digest[1], None), ("5", digest[0], "1"), ("5", digest[1], "2"), ("5", digest[2], None)]
    assert sorted((r["page_id"], r["payload_digest"], r["refers_to"] or "") for r in got) == sorted((*w[:2], w[2] or "") for w in want)
    assert {bytes(r["payload"]).decode() for r in got if r["payload"] is not None} == set(texts)


class _Bytes(io.BytesIO):
    def size(self):
        return len(self.getbuffer())

    def read_at(self, size, start):
        return bytes(self.getbuffer()[start : start + size])


@pytest.mark.parametrize("wide", [False, True])
def test_directories_of_plain_and_large_packages(wide, monkeypatch):
    if wide:  # writes the 64-bit fields although the package is small
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = _Bytes()
    with zipfile.ZipFile(file, "w") as z:
        z.writestr("a", b"x" * 30)
        z.writestr("é", b"stored data")
        z.writestr("c", b"y" * 99, zipfile.ZIP_DEFLATED)
        z.comment = b"PK\x05\x06 in a comment"
    found = warc_zip.members(file)
    assert list(found) == ["a", "é", "c"] and [m.plain for m in found.values()] == [True, True, False]
    assert file.read_at(found["é"].size, found["é"].start) == b"stored data"
    with pytest.raises(ValueError):
        warc_zip.members(_Bytes(b"no package"))


def test_page_text_without_furniture(spark):
    template = "<html><body><nav>Menu</nav><div class='page'><div class='intro'>Welcome to our site</div><div class='story'>{}</div></div></body>"
    marked = "<aside>Side</aside><article><h1>Head &amp;  <b>li</b>ne</h1><p>One<br>two<p class='ad'>Buy<p>three</article><footer>End"
    stories = [f"<p>Story {i} about <i>thing</i> {i * i}</p>" for i in range(8)]
    rows = [(i, "http://s.example/" + str(i), template.format(s)) for i, s in enumerate(stories)]
    rows += [(20, "http://t.example", marked), (21, None, None), (22, "u", ""), (23, "u", "<script>x</script><!-- open"), (24, "u", "a < b <![x[ ]]> c")]
    frame = spark.createDataFrame([(*r, "d", "h") for r in rows], SCHEMA)
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in site_tree.main_text(frame).collect()}
    want = {i: f"Story {i} about thing {i * i}" for i in range(8)}  # the greeting is the same on all pages of the site
    want |= {20: "Head & line One two three", 21: "", 22: "", 23: "", 24: "a < b c"}
    assert got == {k: (v, len(v)) for k, v in want.items()}
    assert site_tree.main_text(frame.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<body>Skip<article><h1>Head {0}</h1><div>Body {0}</div><ul><li>Item {0}</ul><nav>Menu</nav></article>",
    "<body><h1>Head {0}</h1><div>Body {0}</div><ul><li>Item {0}</ul><nav>Menu</nav>",
])
def test_copied_pages_do_not_cut_the_text_of_others(spark, page):
    stories = [0] * 30 + [1, 2, 3]
    rows = [(i, f"http://s.example/{i}", page.format(n), "d", "h") for i, n in enumerate(stories)]
    got = {r["page_id"]: r["text"] for r in site_tree.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"Head {n} Body {n} Item {n}" for i, n in enumerate(stories)}


def test_entropy_cuts_nothing_inside_an_article(spark):
    page = "<body><article><h1>Head {0}</h1><div>{1}</div></article>"
    rows = [(i, "http://s.example", page.format(i, "Same body" if i else "Another"), "d", "h") for i in range(9)]
    got = {r["page_id"]: r["text"] for r in site_tree.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"Head {i} " + ("Same body" if i else "Another") for i in range(9)}


def test_the_tree_of_a_site_decides_on_pages_that_mark_an_article(spark):
    page = "<body>Skip<nav>Menu</nav><article><h1>Head {0}</h1><div>Body {0}</div><aside>See also</aside></article><footer>End {0}"
    rows = [(i, "http://s.example", page.format(i), "d", "s.example") for i in range(9)]
    frame = spark.createDataFrame(rows, SCHEMA)
    (tree,) = site_tree.low_importance_nodes(frame).collect()
    for r in rows:
        assert site_tree.page_text(r[2], set(tree["nodes"])) == f"Head {r[0]} Body {r[0]}"
        assert site_tree.page_text(r[2], set()) == f"Skip Menu Head {r[0]} Body {r[0]} See also End {r[0]}"


def test_dirty_pages_take_linear_time():
    import time

    took = []
    for n in (10_000, 40_000):
        start = time.process_time()
        site_tree.page_text("<div>" * n + "</b>" * n + "<a href='" + "<p>" * n, set())
        took.append(time.process_time() - start)
    assert took[1] < 10 * took[0]


def test_archives_of_odd_ids_are_read_in_several_tasks(spark, scratch):
    draw = random.Random(2)
    ids = ["a\u2028b", "c\x85 d", "é", None, *map(str, range(6))]
    rows = [(i, "u", draw.randbytes(1_000_000).hex(), "d", "h") for i in ids]
    frame = spark.createDataFrame(rows, SCHEMA.replace("page_id long", "page_id string")).coalesce(1)
    got = warc_zip.archive_round_trip(spark, frame, f"file://{scratch}/odd")
    assert got.rdd.getNumPartitions() > 1
    assert {(r["page_id"], bytes(r["payload"]).decode()) for r in got.collect()} == {(r[0], r[2]) for r in rows}


def test_addresses_of_object_stores():
    system, path = file_system("s3a://bucket/folder/file?region=us-east-1")
    assert system.type_name == "s3" and path == "bucket/folder/file"
