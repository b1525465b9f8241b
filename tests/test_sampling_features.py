"""Sampling laws and text features against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from pageloom.functions.text import english_stop_words
from pageloom.operators import features as FT
from pageloom.operators.ordering import latest_rows


def _labelled(spark, n=600, pos_every=7):
    return spark.createDataFrame([(f"{i:05d}", 1.0 if i % pos_every == 0 else 0.0) for i in range(n)], "id string, label double")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


# made-up page texts
DOCS = [("a", "the cat sat on the mat mat"), ("b", "dog dog dog cat"), ("c", "the and of"), ("d", "")]


def _records(spark):
    return spark.createDataFrame(DOCS, "id string, text string")


def _brute_terms():
    stop = set(english_stop_words())
    return {i: [w for w in t.split() if w not in stop] for i, t in DOCS}


def test_stop_word_list():
    words = english_stop_words()
    assert len(words) == 181 and "the" in words and "cat" not in words


def test_tfidf_terms_against_brute_force(spark):
    terms = _brute_terms()
    n = len(DOCS)
    df = Counter(t for ts in terms.values() for t in set(ts))
    got = {(r["id"], r["term"]): r for r in FT.tfidf_terms(_records(spark), "l2", "smooth").collect()}
    want = {}
    for i, ts in terms.items():
        c = Counter(ts)
        l2 = math.sqrt(sum(v * v for v in c.values()))
        for t, v in c.items():
            want[(i, t)] = (v, v / l2, math.log(n / (1 + df[t])))
    assert got.keys() == want.keys()
    for k, (cnt, tf, idf) in want.items():
        assert got[k]["count"] == cnt and abs(got[k]["tf"] - tf) < 1e-12 and abs(got[k]["idf"] - idf) < 1e-12


def test_tfidf_terms_give_common_and_rare_terms_their_frequencies(spark, monkeypatch):
    # made-up page texts: one missing, one without terms, and an id that comes twice
    rows = [("a", "cat dog cat"), ("a", "cat bird"), ("b", "cat dog"), (None, "dog fish"), ("c", None), ("d", "the and")]
    records = spark.createDataFrame(rows, "id string, text string")
    often, once = math.log(6 / 3), math.log(6)
    want = Counter([("a", "cat", 2, often), ("a", "dog", 1, often), ("a", "cat", 1, often), ("a", "bird", 1, once),
                    ("b", "cat", 1, often), ("b", "dog", 1, often), (None, "dog", 1, often), (None, "fish", 1, once)])
    for common in (1, 3, FT.COMMON_TERMS):
        monkeypatch.setattr(FT, "COMMON_TERMS", common)
        got = FT.tfidf_terms(records)
        assert Counter(tuple(r) for r in got.select("id", "term", "count", "idf").collect()) == want
    # the rows of common terms stay where they are
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject(limit=20000" in plan


def test_bag_of_words_vocabulary(spark):
    got = sorted((r["id"], r["term"], r["index"], r["count"]) for r in FT.bag_of_words(_records(spark), 2).collect())
    # totals: dog 3, cat 2, mat 2 (tie broken by term), so the vocabulary is dog, cat
    assert got == [("a", "cat", 1, 1), ("b", "cat", 1, 1), ("b", "dog", 0, 3)]


def test_ngrams(spark):
    df = spark.createDataFrame([("x", "a b c"), ("y", "a")], "id string, text string")
    got = {r["id"]: r["ngrams"] for r in FT.ngrams(df, 2).collect()}
    assert got == {"x": ["a b", "b c"], "y": []}


def test_tokenize_space_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("x", " a  B "), ("y", "")], "id string, text string")
    got = {r["id"]: r["tokens"] for r in FT.tokenize_space(df).collect()}
    assert got == {"x": ["", "a", "", "B", ""], "y": [""]}


def test_hashed_features_sum_and_idf(spark):
    df = spark.createDataFrame(
        [("1", 1.0, "cat dog", ["l"], []), ("2", 0.0, "cat", [], ["i", "j"]), ("3", 0.0, "cat bird", [], [])],
        "id string, label double, text string, links array<string>, images array<string>",
    )
    rows = {r["id"]: r for r in FT.hashed_features(df, 64).collect()}
    for r in rows.values():
        assert sum(r["tf"]) == r["n_terms"] and len(r["features"]) == 66
    assert rows["1"]["features"][64:] == [1.0, 0.0] and rows["2"]["features"][64:] == [0.0, 2.0]
    # 'cat' is in all 3 records: weight ln(4/4) = 0; 'dog' in one: ln(4/2)
    assert sorted(v for v in rows["1"]["features"][:64] if v) == [math.log(2)]


def test_approx_top_terms_error_bounds(spark, data_root):
    from pageloom.plans import common as C

    recs = C.current_records(spark, f"{data_root}/sf0.01").persist()
    exact = {r["term"]: r["count"] for r in FT.term_counts(recs).groupBy("term").agg(F.sum("count").alias("count")).collect()}
    total = sum(exact.values())
    for counters in (2000, 50):  # a small summary forces the reduction step to run
        got = FT.approx_top_terms(recs.repartition(3), 20, counters).collect()
        bound = total / (counters + 1)
        assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
        for r in got:
            assert exact[r["term"]] - bound - 1e-9 <= r["n"] <= exact[r["term"]]
        kth = sorted(exact.values(), reverse=True)[19]
        returned = {r["term"] for r in got}
        assert all(t in returned for t, c in exact.items() if c > kth + 2 * bound)
    recs.unpersist()


def test_latest_rows_settle_ties_by_the_rest(spark):
    day = [dt.datetime(2026, 1, d) for d in (1, 2)]
    rows = [("a", day[0], 200, "x"), ("a", day[1], 200, None), ("b", None, 500, "z"), ("b", day[0], 200, "p"), ("b", day[0], 200, "q"),
            ("b", day[0], 200, "q"), ("c", None, 404, None), ("c", None, 200, "w"), (None, day[0], 200, "n"), (None, day[1], 200, "m")]
    df = spark.createDataFrame(rows, "url string, at timestamp_ntz, status int, html string")
    got = {tuple(r) for r in latest_rows(df, "url", "at", ["status", "html"]).collect()}
    assert got == {("a", day[1], 200, None), ("b", day[0], 200, "q"), ("c", None, 404, None), (None, day[1], 200, "m")}
