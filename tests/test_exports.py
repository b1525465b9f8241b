"""Sinks read back: JSON lines per bucket, Avro, libsvm, embedding TSV files and label quarantine."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from pageloom.operators import labels as L
from pageloom.operators import records as R
from pageloom.plans import digits, labels, models, pages
from pageloom.sources.tables import read_table


def _multiset(df, cols):
    return sorted(tuple(str(x) for x in r) for r in df.select(*cols).collect())


def test_json_lines_per_bucket_round_trip(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    out = f"{scratch}/json"
    back = pages.extract_page_records(spark, d, out_dir=out)
    direct = R.extract_records(read_table(spark, d, "page_files"))
    cols = ["bucket", "id", "path", "text", "title", "links", "images"]
    assert _multiset(back, cols) == _multiset(direct, cols)
    buckets = {b.split("=")[1] for b in os.listdir(out) if b.startswith("bucket=")}
    assert buckets == {r["bucket"] for r in direct.select("bucket").distinct().collect()}
    some = pages.extract_page_records(spark, d, buckets=[0], sections=[1], out_dir=f"{scratch}/json2").collect()
    assert some and all(r["bucket"] == "0" and r["id"].startswith("1") for r in some)


def test_avro_round_trip(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    back = pages.publish_records_avro(spark, d, out_dir=f"{scratch}/avro")
    assert back.columns == ["id", "images", "links", "text", "title"]
    direct = R.extract_records(read_table(spark, d, "page_files"))
    assert _multiset(back, back.columns) == _multiset(direct, back.columns)


def test_no_avro_is_written_for_records_that_break_the_schema(spark, data_root, scratch, monkeypatch):
    extract = R.extract_records
    monkeypatch.setattr(R, "extract_records", lambda files: extract(files).withColumn("links", F.array(F.lit(None).cast("string"))))
    with pytest.raises(ValueError, match="nothing written"):
        pages.publish_records_avro(spark, f"{data_root}/sf0.001", out_dir=f"{scratch}/avro")
    assert not os.path.exists(f"{scratch}/avro")


def test_libsvm_round_trip(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    back = models.export_libsvm(spark, d, out_dir=f"{scratch}/svm")
    feats = models.page_feature_vectors(spark, d, out_dir=f"{scratch}/feat")
    want = sorted((r["label"], tuple(i for i, v in enumerate(r["features"]) if v != 0),
                   tuple(round(v, 9) for v in r["features"] if v != 0)) for r in feats.collect())
    got = sorted((r["label"], tuple(r["indices"]), tuple(round(v, 9) for v in r["values"])) for r in back.collect())
    assert got == want


def test_embedding_files(spark, data_root, scratch):
    out = f"{scratch}/emb"
    rows = digits.digit_embedding_export(spark, f"{data_root}/sf0.01", out_dir=out).orderBy("name").collect()
    meta = "".join(open(f).read() for f in sorted(glob.glob(f"{out}/metadata/part-*"))).splitlines()
    vec = "".join(open(f).read() for f in sorted(glob.glob(f"{out}/vectors/part-*"))).splitlines()
    assert meta[0] == "Name\tClass" and len(meta) == len(rows) + 1 and len(vec) == len(rows)
    assert meta[1:] == [f"{r['name']}\t{r['class']}" for r in rows]
    assert [r["name"] for r in rows] == [f"{i:06d}" for i in range(len(rows))]
    assert [r["digit_id"] for r in rows] == sorted(r["digit_id"] for r in rows)
    assert [float(x) for x in vec[0].split("\t")] == pytest.approx(rows[0]["embedding"])


def test_label_quarantine_and_strict_mode(spark, data_root, scratch):
    d = f"{data_root}/odd"
    raw = read_table(spark, d, "page_labels")
    out = f"{scratch}/labels"
    good = labels.load_sponsored_labels(spark, d, out_dir=out)
    bad = spark.read.json(f"{out}/quarantine")
    non_header = raw.where(F.col("file") != "file").count()
    assert good.count() + bad.count() == non_header
    if bad.count():
        with pytest.raises(L.MalformedLabels):
            labels.load_sponsored_labels(spark, d, strict=True, out_dir=f"{scratch}/strict")


def test_upsert_in_batches_equals_current_records(spark, data_root, scratch):
    d = f"{data_root}/odd"
    got = {r["id"]: r for r in pages.page_records_upsert(spark, d, table_dir=f"{scratch}/t", batches=3).collect()}
    want = {r["id"]: r for r in R.current_records(read_table(spark, d, "page_files"), with_versions=True).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert tuple(got[k][c] for c in w.asDict()) == tuple(w), k
