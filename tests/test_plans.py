"""Physical-plan shape: Python stages only where intended, no nested-loop joins, pushed filters."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from pageloom.functions.text import ascii_strip, clean_text, drop_empty, id_from_path, terms, words
from pageloom.operators import features
from pageloom.operators import links as LK
from pageloom.operators import records as R
from pageloom.plans import labels, links, scores
from pageloom.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_has_one_python_stage(spark, data_root):
    plan = _plan(R.extract_records(read_table(spark, f"{data_root}/sf0.001", "page_files")))
    assert plan.count("MapInArrow") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_column_helpers_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a/1_raw_html.txt", [" Café 10 ", None, ""])], "path string, texts array<string>")
    out = df.select(
        id_from_path("path"), clean_text(drop_empty(F.transform("texts", ascii_strip))).alias("t")
    ).select("*", words("t"), terms("t"))
    plan = _plan(out)
    assert "Python" not in plan and "MapInArrow" not in plan


def test_words_are_matched_and_not_split_apart(spark):
    # made-up texts with words at both ends, none at all, and letters of other scripts
    texts = [None, "", " ", "-,;", "Cat", " the_1 CAT--x9\tb\n", "caf\u00e9s \u212aelvin a\U0001f600b", "a\u0000b\u2028c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = rows.select("n", words("text").alias("words"))
    want = [t if t is None else [w for w in re.split("[^a-z0-9_]+", t.lower()) if w] for t in texts]
    assert [r["words"] for r in got.orderBy("n").collect()] == want
    plan = _plan(got)
    assert "regexp_extract_all" in plan and "split(" not in plan


def test_no_nested_loop_joins(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in (links.filter_domains(spark, d), scores.area_under_pr(spark, d), scores.model_run_comparison(spark, d),
               labels.stratified_kfold(spark, d)):
        plan = _plan(df)
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_run_filter_reaches_the_scan(spark, data_root):
    plan = _plan(scores.accuracy(spark, f"{data_root}/sf0.001", run="forest_h20_t10_d4"))
    assert "EqualTo(run_name,forest_h20_t10_d4)" in plan


def test_terms_are_counted_without_a_shuffle(spark):
    records = spark.createDataFrame([("1", "b a b the"), ("2", None), ("3", "")], "id string, text string")
    counts = features.term_counts(records)
    assert "Exchange" not in _plan(counts) and {tuple(r) for r in counts.collect()} == {("1", "b", 2)}


def test_links_need_no_python_after_parsing(spark, data_root):
    records = R.current_records(read_table(spark, f"{data_root}/sf0.001", "page_files"))
    for df in (LK.link_parts(records), LK.third_party_links(records)):
        assert "EvalPython" not in _plan(df)
