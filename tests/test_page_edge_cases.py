"""Unusual pages, links, samples and tables: small hand-made rows with the results they must give."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from pageloom.operators import html as H
from pageloom.operators import vectors as V
from pageloom.plans import labels, models, pages
from pageloom.streaming import jobs as streams


def _texts(html: str, tag: str = "p") -> list[str]:
    doc = H.parse_document(html)
    return [doc.text(e) for e in doc.elements if e.tag == tag]


def test_bad_declaration_does_not_end_the_page():
    assert _texts("<p>a</p><![foo[x]]><p>b</p>") == ["a", "b"]


def test_paragraph_ends_at_next_one_inside_an_object():
    assert _texts("<p>one<object><p>two") == ["one", "two"]


def test_attribute_without_value_equals_the_empty_string():
    assert len(H.find_fields("input", {"disabled": ""}, False)("<input disabled><input>")[0]) == 1


def test_unclosed_elements_take_linear_time():
    took = []
    for n in (10_000, 40_000):
        start = time.process_time()
        H.parse_document("<div>" * n + "</b>" * n)
        took.append(time.process_time() - start)
    assert took[1] < 10 * took[0]


def test_no_fractions_keep_no_rows(spark, data_root):
    assert labels.stratified_sample(spark, f"{data_root}/sf0.001", fractions={}).count() == 0


def test_brightest_pixel_scales_to_255(spark):
    rows = spark.createDataFrame([(1, [0.1, 0.7, 0.3])], "digit_id long, pixels array<float>")
    assert sorted(V.scale_rows(rows, invert=False, to_bytes=True).first()["values"])[::2] == [0.0, 255.0]


def test_an_image_range_is_computed_once(spark):
    rows = spark.createDataFrame([(1, [0.1, 0.7, 0.3])], "digit_id long, pixels array<float>")
    plan = V.scale_rows(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_min") == plan.count("array_max") == 1


def test_large_batches_are_parsed_in_slices(spark):
    pages = [None, "<p>é</p>", "<p>" + "x" * 3_000_000, "", "<p>" + "y" * 1_500_000, "<p>" + "z" * 1_500_000, "<p>last"]
    batch = pa.RecordBatch.from_pydict({"id": range(7), "html": pages})
    assert [part.column("id").to_pylist() for part in H.slices(batch, "html")] == [[0, 1], [2], [3, 4], [5, 6]]
    frame = spark.createDataFrame([(i, page) for i, page in enumerate(pages)], "id long, html string").coalesce(1)
    field = T.StructField("div_texts", T.ArrayType(T.StringType()))
    lengths = H.parse_pass(frame, "html", ["id"], lambda page: ([str(len(page or ""))],), [field]).collect()
    assert [(r["id"], r["div_texts"]) for r in lengths] == [(i, [str(len(page or ""))]) for i, page in enumerate(pages)]


def test_label_samples_read_no_html(spark, data_root):
    plan = labels.kfold(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "MapInArrow" not in plan and "html" not in plan.split("Physical Plan")[1]


def test_lookup_by_plain_file_name(spark, scratch):
    row = [("0/55.html", "http://a.example/", None, "<p>found</p>")]
    schema = "path string, url string, fetched_at timestamp_ntz, html string"
    spark.createDataFrame(row, schema).write.parquet(f"{scratch}/page_files.parquet")
    assert [r["text"] for r in pages.page_lookup_by_id(spark, scratch, "55.html").collect()] == ["found"]


def test_streams_read_folder_tables(spark, data_root, scratch):
    table = spark.read.parquet(f"{data_root}/sf0.001/train_scalars.parquet")
    table.repartition(3).write.parquet(f"{scratch}/train_scalars.parquet")
    one = streams.latest_scalars_stream(spark, f"{data_root}/sf0.001").select("run", "tag", "step").collect()
    assert one and sorted(one) == sorted(streams.latest_scalars_stream(spark, scratch).select("run", "tag", "step").collect())


def test_missing_model_is_an_error(spark, data_root, scratch):
    with pytest.raises(FileNotFoundError):
        models.score_new_pages(spark, f"{data_root}/sf0.001", model_dir=f"{scratch}/none")


def test_first_rows_and_joined_labels(spark, data_root):
    d = f"{data_root}/sf0.001"
    first = [r["id"] for r in pages.first_rows(spark, d, 5).collect()]
    files = [os.path.basename(r["path"]).split("_")[0] for r in spark.read.parquet(f"{d}/page_files.parquet").collect()]
    assert first == sorted(set(files))[:5]
    joined = labels.join_labels(spark, d)
    assert {r["label"] for r in joined.select("label").distinct().collect()} <= {0.0, 1.0} and joined.count() > 0
