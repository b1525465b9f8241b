"""Document jobs against plain-Python versions of their definitions, on rows made up for the tests."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from pageloom.llm import byte_bpe, mixing, quality_model, quality_rules, shards, simhash, sketches, token_shards
from pageloom.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df, column):
    return {r["doc_id"]: r[column] for r in df.select("doc_id", column).collect()}


def groups(codes: dict, near) -> dict:
    """Smallest member reachable from each key by links that near(a, b) tells of."""
    found = {k: k for k in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if near(codes[a], codes[b]) and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_fingerprints_follow_their_definition(docs):
    got = simhash.near_duplicate_groups(docs)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got.collect()}
    codes = {}
    for r in docs.collect():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        codes[r["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {k: v[0] for k, v in found.items()} == {k: f"{v:016x}" for k, v in codes.items()}
    want = groups({k: v for k, v in codes.items() if k is not None}, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {k: v[1] for k, v in found.items() if k is not None} == want
    assert got.count() == docs.count()
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({v[1] for v in found.values()})


def test_unlike_texts_are_kept_whatever_their_ids(docs, spark):
    made = [" ".join(f"w{i}x{k * k}" for k in range(40)) for i in range(5)]
    rows = [(None, made[0]), (None, made[1]), (None, made[1]), (7, made[2]), (7, made[3]), (None, made[3]), (8, made[4]), (9, made[4]), (None, None)]
    frame = spark.createDataFrame([(i, t, "a", None, None, None, None) for i, t in rows], docs.schema)
    kept = simhash.one_per_group(frame)
    want = [(None, made[0]), (None, made[1]), (7, made[2]), (7, made[3]), (8, made[4]), (None, None)]
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(want)


def test_mix_takes_documents_without_ids_one_by_one(docs, spark):
    frame = spark.createDataFrame([(None, f"one two w{i}", "a", None, None, None, None) for i in range(40)], docs.schema)
    mixed = mixing.mixed_documents(frame, share=0.5)
    assert mixed.columns == frame.columns and mixed.count() == 20 == mixed.distinct().count()


@pytest.mark.parametrize("largest", [2, 4096])
def test_index_finds_every_link_also_in_dense_groups(spark, largest):
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 62, 40)
    codes = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centre for a, b in rng.integers(0, 62, (12, 2))}
    frame = spark.createDataFrame([(c,) for c in codes], "code long")
    forest = {r["a"]: r["b"] for r in connected_components(simhash.link_codes(frame, 2, largest)).collect()}
    want = groups({c: c for c in codes}, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {c: forest.get(c, c) for c in codes} == want


def test_components_of_long_chains(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 301)}


def test_shards_are_gapless_and_move_rows_only_into_a_new_one(docs, spark):
    rows = shards.assign_shards(docs, 8, rows_per_task=3).collect()
    for k in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert slots == list(range(len(slots)))
    assert len(rows) == docs.count() and all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    many = spark.range(20_000).withColumn("s", shards.jump_shard(F.col("id"), 10)).groupBy("s").count().collect()
    assert len(many) == 10 and all(1_800 < r["count"] < 2_200 for r in many)


def test_mix_meets_its_targets(docs):
    docs = docs.where("text IS NULL OR length(text) < 9999")  # a few huge texts couldn't add up to a target
    rows = mixing.mix(docs).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    size = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in docs.collect()}
    assert len(rows) == docs.count() and all(r["size"] == size[r["doc_id"]] and 0 <= r["copies"] <= 2 for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[source[r["doc_id"]]] += r["size"] * r["copies"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 40 for s in target), (taken, target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in rows)) < 1


def test_budget_is_met_exactly_when_lengths_allow():
    lengths, counts = np.array([3, 70, 1_000, 50_001]), np.array([40, 19, 70, 30])
    for budget in (0, 9, 70 * 9 + 3, 123_456, 1_500_000):
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and 0 <= budget - (taken * lengths).sum() < 70


@pytest.mark.parametrize("budget, want", [(90_000, 100_000), (40_000, 0), (250_000, 200_000), (290_000, 300_000)])
def test_long_documents_come_as_near_to_a_budget_as_they_can(budget, want):
    lengths, counts = np.array([100_000]), np.array([3])
    assert (mixing.fit_budget(lengths, counts, budget) * lengths).sum() == want


def test_rule_counts_follow_their_definition(docs):
    rows = quality_rules.add_statistics(docs.select("doc_id", "text")).collect()
    for r in rows:
        text = r["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 8)}
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_rule_counts_leave_other_columns_alone(docs):
    counted = quality_rules.add_statistics(docs)
    assert counted.columns[: len(docs.columns)] == docs.columns
    assert {(r["_words"], r["slot"]) for r in counted.collect()} == {(r["_words"], r["slot"]) for r in docs.collect()}


def test_exact_binomial_bound(spark):
    from math import comb

    cases = [(0, 50), (3, 200), (9, 1_000), (30, 100)]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.at_most(F.col("k"), F.col("n"), 0.05).alias("p"))
    for k, n, p in got.collect():
        want = 1.0 if k >= n * 0.05 else sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(want, rel=1e-9)


def test_cutoffs_need_enough_good_documents(spark):
    share = "CASE WHEN id % 5 = 0 THEN 0.12D ELSE 0D END AS symbol_share"
    columns = ["200L AS n_words", "0L AS n_repeat_words", share, "0D AS capital_share"]
    some = spark.range(2_000).selectExpr(*columns, "CASE WHEN id % 5 = 0 THEN 0 ELSE 1 END AS quality")
    assert quality_rules.proven_cutoffs(some).first()["most_symbol_share"] == 0.1
    assert quality_rules.proven_cutoffs(some.limit(40)).count() == 0
    assert quality_rules.judge(some.drop("quality"), quality_rules.proven_cutoffs(some)).where("kept").count() == 1_600


def test_quality_model_tells_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_model.score_quality(docs, quality_model.learn_quality(docs, labels)).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    assert all((zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) == r["held_out"] for r in scored.collect())


def test_quality_model_without_labels(docs, spark):
    model = quality_model.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in quality_model.score_quality(docs, model).collect()} == {0.5}


def test_sketches_estimate_and_merge(docs, spark):
    got = by_id(sketches.add_sketch(docs, "text", "made"), "made")
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    grams = lambda t: {tuple(w[i : i + 5]) for w in [WORD.findall(t)] for i in range(max(1, len(w) - 4)) if w}
    assert all(len(v) == min(sketches.K, len(grams(text[k]))) for k, v in got.items())
    long = " ".join(map(str, range(3_000)))
    pair = spark.createDataFrame([(long, long[: len(long) // 2])], "a string, b string")
    pair = sketches.add_sketch(sketches.add_sketch(pair, "a", "x"), "b", "y")
    x, y = F.col("x"), F.col("y")
    row = pair.select(sketches.resemblance(x, y), sketches.containment(y, x), sketches.distinct_shingles(x)).first()
    assert abs(row[0] - 0.5) < 0.15 and row[1] > 0.7 and abs(row[2] / 2_996 - 1) < 0.3
    halves = pair.select(F.lit(1).alias("g"), "x").union(pair.select(F.lit(1), "y"))
    assert sketches.merge_sketches(halves, ["g"], "x").first()["x"] == pair.first()["x"]


def test_tokens_equal_the_library_and_decode(docs, ranks):
    encoding = tiktoken.Encoding("own", pat_str=token_shards.PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoding.encode_ordinary(text[r["doc_id"]])
        assert bytes(r["decoded"]).decode() == text[r["doc_id"]]


def test_pieces_of_odd_strings_equal_the_library(ranks):
    import random

    encoding = tiktoken.Encoding("own", pat_str=token_shards.PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts = ["'", "s", "t", "re", "ve", "ll", " ", "  ", "\n", "\t", " ", "1", "!", "é", "世界", "😀", "a", "\r\n", "\x1c"]
    draw = random.Random(2)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5_000)] + ["ab" * 4_000, "'s" * 999]
    ids = byte_bpe.Codec(ranks).encode([t.encode() for t in texts])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [encoding.encode_ordinary(t) for t in texts]


def test_token_shards_hold_every_sequence_once(docs, ranks, scratch):
    encoding = tiktoken.Encoding("own", pat_str=token_shards.PATTERN, mergeable_ranks=ranks, special_tokens={})
    folder = f"file://{scratch}/tokens"
    places = token_shards.write_token_shards(docs, ranks, folder, row_tokens=64, shard_sequences=20).collect()
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert sorted(p["slot"] for p in places) == list(range(docs.count()))
    held = {k: np.concatenate(list(token_shards.read_rows(folder, k, row_tokens=64))) for k in {p["shard"] for p in places}}
    for p in places:
        assert encoding.decode(held[p["shard"]][p["start"] : p["start"] + p["n_tokens"]].tolist()) == text[p["doc_id"]]
    later = np.concatenate(list(token_shards.read_rows(folder, 0, row=2, row_tokens=64)))
    assert (later == held[0][128:]).all()


@pytest.mark.parametrize("n", [1, 2, 5, 1_000, 65_537])
def test_slots_are_a_permutation(n):
    one, other = (token_shards.permuted(np.arange(n), n, key) for key in (1, 2))
    assert sorted(one) == sorted(other) == list(range(n)) and (n < 9 or (one != other).any())


def test_empty_tables_give_empty_results(docs, spark, ranks, scratch):
    none = spark.createDataFrame([], docs.schema)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.learn_quality(none, labels)
    counted = quality_rules.add_statistics(none.select("doc_id", "text"))
    results = [
        simhash.near_duplicate_groups(none), simhash.one_per_group(none), shards.assign_shards(none), mixing.mix(none),
        quality_model.score_quality(none, model), sketches.add_sketch(none, "text", "made"), byte_bpe.encode_documents(none, ranks),
        quality_rules.judge(counted, quality_rules.proven_cutoffs(counted.join(labels, "doc_id"))),
        token_shards.write_token_shards(none, ranks, f"file://{scratch}/none"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
