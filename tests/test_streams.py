"""Streaming jobs stopped and restarted between batches end where one batch run ends."""

from __future__ import annotations

import datetime as dt
import math

from pageloom.operators import records as R
from pageloom.operators import scalars as SC
from pageloom.sources.tables import PAGE_FILES, TRAIN_SCALARS
from pageloom.streaming import jobs as S

T = [dt.datetime(2026, 1, 5) + dt.timedelta(days=i) for i in range(6)]
# page files and training-log rows below are made up for the tests
FILES = [
    [("0/1_raw_html.txt", "http://a.example.com/x", T[2], "<p>one v2</p>"), ("0/2_raw_html.txt", None, T[0], "<p>two</p>")],
    [("0/1_raw_html.txt", "http://a.example.com/x", T[1], "<p>one v1</p>")],  # late, older fetch
    [("0/1_raw_html.txt", "http://a.example.com/x", T[2], "<p>one v2</p>"), ("4/3_raw_html.txt", "u", None, "")],
    [("0/2_raw_html.txt", None, T[4], "<title>t</title><p>two v2</p>")],
]


def _write(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_ingest_resumes_without_loss_or_double_counting(spark, scratch):
    src, table = f"{scratch}/in", f"{scratch}/table"
    for i, rows in enumerate(FILES[:2]):
        _write(spark, rows, PAGE_FILES, f"{src}", i)
    S.incremental_page_ingest(spark, "", source=f"{src}/*", table_dir=table)
    for i, rows in enumerate(FILES[2:], start=2):
        _write(spark, rows, PAGE_FILES, f"{src}", i)
    got = {r["id"]: r for r in S.incremental_page_ingest(spark, "", source=f"{src}/*", table_dir=table).collect()}
    every = spark.createDataFrame([r for rows in FILES for r in rows], PAGE_FILES)
    want = {r["id"]: r for r in R.current_records(every, with_versions=True).collect()}
    assert got.keys() == want.keys()
    for k in want:
        for c in ("path", "fetched_at", "text", "title", "versions"):
            assert got[k][c] == want[k][c], (k, c)
    assert got["1"]["text"] == "one v" and got["1"]["versions"] == 2  # digits are deleted from text


def test_latest_scalars_stream_keeps_late_rows(spark, scratch):
    src, table = f"{scratch}/in", f"{scratch}/latest"
    batches = [
        [("r", 10, "xent", 0.5, T[1]), ("r", 20, "xent", 0.4, T[2])],
        [("r", 5, "xent", 0.9, T[0])],  # late row for an older step
        [("r", 20, "xent", 0.3, T[3]), ("r", 20, "accuracy", math.nan, T[3])],  # rewrite of the largest step
    ]
    _write(spark, batches[0], TRAIN_SCALARS, src, 0)
    S.latest_scalars_stream(spark, "", source=f"{src}/*", table_dir=table)
    for i, rows in enumerate(batches[1:], start=1):
        _write(spark, rows, TRAIN_SCALARS, src, i)
    got = {(r["run"], r["tag"]): r for r in S.latest_scalars_stream(spark, "", source=f"{src}/*", table_dir=table).collect()}
    allrows = spark.createDataFrame([r for b in batches for r in b], TRAIN_SCALARS)
    want = {(r["run"], r["tag"]): r for r in SC.latest_per_tag(SC.dedupe_scalars(allrows)).collect()}
    assert got.keys() == want.keys()
    assert got[("r", "xent")]["step"] == 20 and got[("r", "xent")]["value"] == 0.3
    assert math.isnan(got[("r", "accuracy")]["value"])


def test_stream_scores_equal_batch_scores(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from pageloom.plans import models
    from pageloom.sources.tables import read_table

    d = f"{data_root}/sf0.001"
    model_dir = f"{scratch}/model"
    models.sponsored_text_model(spark, d, model_dir=model_dir)
    pf = read_table(spark, d, "page_files")
    half = F.pmod(F.xxhash64("path", "fetched_at"), F.lit(2))
    src, table = f"{scratch}/in", f"{scratch}/scores"
    pf.where(half == 0).coalesce(1).write.parquet(f"{src}/a")
    S.stream_score_pages(spark, d, model_dir=model_dir, source=f"{src}/*", table_dir=table)
    pf.where(half == 1).coalesce(1).write.parquet(f"{src}/b")
    got = sorted(tuple(r) for r in S.stream_score_pages(spark, d, model_dir=model_dir, source=f"{src}/*", table_dir=table).collect())
    want = sorted(tuple(r) for r in models.score_new_pages(spark, d, model_dir=model_dir, out_dir=f"{scratch}/batch").collect())
    assert [r[0] for r in got] == [r[0] for r in want]
    for a, b in zip(got, want):
        assert abs(a[1] - b[1]) < 1e-12 and a[2] == b[2]


def test_ingest_of_odd_tables_with_restarts(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from pageloom.sources.tables import read_table

    pf = read_table(spark, f"{data_root}/odd", "page_files")
    third = F.pmod(F.xxhash64("path", "fetched_at", "html"), F.lit(3))
    src, table = f"{scratch}/in", f"{scratch}/table"
    for i in range(3):
        pf.where(third == i).coalesce(1).write.parquet(f"{src}/p{i}")
        got = S.incremental_page_ingest(spark, "", source=f"{src}/*", table_dir=table)
    want = {r["id"]: tuple(r) for r in R.current_records(pf, with_versions=True).collect()}
    got = {r["id"]: tuple(r) for r in got.collect()}
    assert got == want
