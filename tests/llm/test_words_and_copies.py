"""Exact duplicates, spelling variants and collocations against plain-Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageloom.llm import exact_dedup, phrases, spelling


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("count", "shift"), [(0, 4), (1, 0), (900, 0), (900, 3), (5_000, 30)])
def test_golomb_codes_return_the_numbers(count, shift):
    numbers = np.unique(np.random.default_rng(count).integers(0, 1 << (12 if shift < 4 else 43), count))
    code = exact_dedup.golomb_encode(numbers, shift)
    assert (exact_dedup.golomb_decode(code, len(numbers), shift) == numbers).all()


@pytest.mark.parametrize("bits", [8, 48])
def test_equal_texts_form_groups_whatever_fingerprints_they_share(docs, spark, monkeypatch, bits):
    monkeypatch.setattr(exact_dedup, "BITS", bits)  # with 8 bits most unlike texts share a fingerprint
    monkeypatch.setattr(exact_dedup, "OWNED", 20)
    extra = spark.createDataFrame([(900 + i, t) for i, t in enumerate(["ÀB c", "àb C", "àB c", "", " "] * 40)], "doc_id long, text string")
    rows = docs.unionByName(extra, allowMissingColumns=True).repartition(5)
    members = defaultdict(list)
    for r in rows.collect():
        members[lowered(r["text"])].append(r["doc_id"])
    want = Counter()
    for text, ids in members.items():
        last = max((i for i in ids if i is not None), default=None)
        want.update((i, last, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    got = exact_dedup.exact_duplicates(rows).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len(members) == len({r["text_sha256"] for r in kept}) and all(r["doc_id"] == r["keep_id"] for r in kept)


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_variants_are_the_words_one_edit_away(spark):
    draw = random.Random(2)
    made = {"".join(draw.choices("abcàÿß", k=draw.randint(1, 6))) for _ in range(500)} | {"a" * 400, "a" * 401, "a" * 399 + "b"}
    counts = {w: draw.choice([1, 2, 15, 200, 3_000]) for w in made}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("near", F.lit("clash"))
    got = {r["word"]: tuple(r[1:]) for r in spelling.spelling_variants(frame).collect()}
    around = {w: sorted((x for x in made if near(w, x)), key=lambda x: (-counts[x], x)) for w in made}
    form = {w: found[0] for w, found in around.items() if found and counts[found[0]] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert got == {w: (form.get(w), root(w), counts[w], len(around[w]), counts.get(form.get(w))) for w in made}


def test_runs_of_letters_are_counted_in_each_text(spark):
    rows = [(1, "Ünder under UNDER x-under"), (2, None), (3, ""), (None, "ÀÉ×÷ÿa Ωmega 12under34")]
    got = spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    want = {(1, "Ünder", 1), (1, "under", 3), (None, "ÀÉ×÷ÿa", 1), (None, "mega", 1), (None, "under", 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_collocations_count_every_occurrence_within_pieces(docs, spark, monkeypatch):
    monkeypatch.setattr(phrases, "PIECE", 9_000)
    monkeypatch.setattr(phrases, "SHARD", 2_000)
    odd = [("as WELL as; as well\tas, X\vwell as\n\nas well" * 9, None), ("x x x x x", "und"), (".;", "fr"), (None, "fr"), ("é à é à é à É", "fr")]
    made = spark.createDataFrame(odd, "text string, lang string")
    rows = docs.select("text", F.coalesce("source", F.lit("de")).alias("lang"), F.lit(1).alias("n")).unionByName(made, allowMissingColumns=True)
    counts = defaultdict(Counter)
    for r in rows.collect():
        for piece in re.split("[.,;:!?\n-\r]", lowered(r["text"])):
            words = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[r["lang"] or "und"].update(zip(*(words[i:] for i in range(k))))
    want = set()
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= 3]
        held = {q for p in candidates if len(p) == 3 for q in (p[:2], p[1:]) if 100 * f[p] >= 50 * f[q]}
        ranked = []
        for p in set(candidates) - held:
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(n for p, n in f.items() if len(p) == 1)
        want |= {(lang, k, p.decode(), -a, left, right, total, -s) for k, (s, a, p, left, right) in enumerate(sorted(ranked)[:50], 1)}
    got = phrases.collocations(rows, least=3, top=50).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_numbered_texts_are_stored_in_short_rows(spark):
    texts = spark.createDataFrame([("en", bytearray(b"one two three, " * 4_000))], "lang string, text binary").repartition(1)
    words = spark.createDataFrame([("en", "one", 0), ("en", "two", 1), ("en", "three", 2)], "lang string, word string, id long")
    rows = [np.frombuffer(r["ids"], np.int32) for r in phrases.number_texts(texts, words).collect()]
    assert max(map(len, rows)) <= phrases.ROW + 4
    assert np.concatenate(rows).tolist() == [-1, 0, 1, 2] * 4_000


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0).withColumn("lang", F.lit("en"))
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert phrases.collocations(none).count() == 0
    assert spelling.letter_runs(none, 3).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
