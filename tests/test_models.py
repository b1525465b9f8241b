"""Laws of the model jobs, checked on the small tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pageloom.operators import features as FT
from pageloom.plans import models


def test_depth_curve_laws(spark, data_root):
    rows = models.tree_depth_validation_curve(spark, f"{data_root}/sf0.01").orderBy("max_depth").collect()
    assert [r["max_depth"] for r in rows] == list(range(1, 10))
    train = [r["train_mse"] for r in rows]
    assert all(b <= a + 1e-12 for a, b in zip(train, train[1:]))
    assert all(min(r["train_mse"], r["holdout_mse"], r["cv_mse"]) >= 0 for r in rows)
    assert min(r["holdout_mse"] for r in rows) < 0.05


def test_network_training_laws(spark, data_root):
    rows = models.digit_network_training(spark, f"{data_root}/sf0.01", iterations=30).orderBy("iteration").collect()
    losses = [r["loss"] for r in rows]
    assert all(math.isfinite(x) for x in losses) and losses[-1] < losses[0]
    assert [r["test_accuracy"] is not None for r in rows] == [False] * (len(rows) - 1) + [True]


def test_grid_search_has_one_best_row(spark, data_root, scratch):
    rows = models.sponsored_model_tuning(spark, f"{data_root}/sf0.01", model_dir=f"{scratch}/m").collect()
    assert len(rows) == 9 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["test_accuracy"] is not None
    top = max(r["cv_area_under_pr"] for r in rows if r["cv_area_under_pr"] is not None)
    assert best["cv_area_under_pr"] == top
    assert all(r["test_accuracy"] is None for r in rows if not r["best"])


def test_better_model_is_promoted_and_scores_every_unlabelled_page(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    text = models.sponsored_text_model(spark, d, model_dir=f"{scratch}/text").first()
    tuned = models.sponsored_model_tuning(spark, d, model_dir=f"{scratch}/tuned", features=(10,), trees=(3,)).first()
    got = models.promote_best_model(spark, d, text_dir=f"{scratch}/text", tuned_dir=f"{scratch}/tuned",
                                    current_dir=f"{scratch}/current", out_dir=f"{scratch}/scores").collect()
    assert [r["model"] for r in got] == ["text", "tuned"] and [r["n_test"] for r in got] == [text["n_test"]] * 2
    want = [(text["area_under_pr"], text["accuracy"]), (tuned["test_area_under_pr"], tuned["test_accuracy"])]
    assert [(r["area_under_pr"], r["accuracy"]) for r in got] == want
    best = [r["promoted"] for r in got].index(True)
    assert sum(r["promoted"] for r in got) == 1 and want[best] == max(want) and best == want.index(max(want))
    again = models.score_new_pages(spark, d, model_dir=f"{scratch}/current").collect()
    assert sorted(again) == sorted(spark.read.parquet(f"{scratch}/scores").collect())


def test_backtest_learns_from_earlier_months_only(spark, scratch):
    # made-up pages: sponsored ones say "offer"; the first month has one label only
    pages, labels = [], []
    for i, (month, label) in enumerate([(1, 0)] * 4 + [(2, 0), (2, 1)] * 6 + [(3, 0)] * 3 + [(3, 1)] * 2):
        html = f"<p>{'cheap offer offer' if label else 'daily news report'}</p>"
        pages.append((f"0/{i}_raw_html.txt", None, dt.datetime(2026, month, 1 + i), html))
        labels.append((f"{i}_raw_html.txt", str(label)))
    pages.append(("0/99_raw_html.txt", None, None, "<p>never dated</p>"))
    labels.append(("99_raw_html.txt", "1"))
    spark.createDataFrame(pages, "path string, url string, fetched_at timestamp_ntz, html string").write.parquet(f"{scratch}/page_files.parquet")
    spark.createDataFrame(labels, "file string, sponsored string").write.parquet(f"{scratch}/page_labels.parquet")
    got = [tuple(r) for r in models.monthly_model_backtest(spark, scratch).orderBy("month").collect()]
    assert got == [(dt.date(2026, 2, 1), 4, 12, 0.5, None, None), (dt.date(2026, 3, 1), 16, 5, 0.6, 1.0, 1.0)]


def test_top_terms_by_label_brute_force(spark):
    # made-up labelled texts
    docs = [("a", 1.0, "cat cat dog the"), ("b", 1.0, "dog bird"), ("c", 0.0, "fish fish fish cat"), ("d", 0.0, "")]
    df = spark.createDataFrame(docs, "id string, label double, text string")
    got = {(r["label"], r["rank"]): (r["term"], r["n"], r["docs"]) for r in FT.top_terms_by_label(df, 2).collect()}
    assert got == {(1.0, 1): ("cat", 2, 1), (1.0, 2): ("dog", 2, 2), (0.0, 1): ("fish", 3, 1), (0.0, 2): ("cat", 1, 1)}


def test_sweep_names_every_network_and_its_loss(spark, data_root):
    rows = models.digit_architecture_sweep(spark, f"{data_root}/sf0.001", iterations=2).collect()
    assert len({r["run"] for r in rows}) == len(rows) == 12
    assert {(r["learning_rate"], r["hidden"], r["width"]) for r in rows} == {(a, h, w) for a in (1e-3, 1e-4, 1e-5) for h in (1, 2) for w in (32, 64)}
    assert all(0 < r["final_loss"] < 10 and 0 <= r["validation_accuracy"] <= 1 for r in rows)


def test_networks_get_their_images_in_few_parts(spark, data_root):
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert models._digits(spark, f"{data_root}/sf0.001").rdd.getNumPartitions() <= 3 * spark.sparkContext.defaultParallelism
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_forest_comparison_tells_settings_apart(spark, data_root):
    rows = models.forest_settings_comparison(spark, f"{data_root}/sf0.01", rates=(0.5, 1.0), subsets=("all",)).collect()
    assert [(r["subsampling_rate"], r["feature_subset"]) for r in rows] == [(0.5, "all"), (1.0, "all")]
    assert all(r["train_area_under_pr"] > 0.5 and 0 <= r["test_area_under_pr"] <= 1 for r in rows)
    assert rows[0]["train_area_under_pr"] != rows[1]["train_area_under_pr"]
