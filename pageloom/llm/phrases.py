"""Collocations: phrases of two or three words that occur together more often than their parts would suggest.

A phrase can only be frequent if the parts without its last and without its first word are. So the search goes by
length, each level from the one before:

* Words are counted; texts become runs of numbers of frequent words, with a gap for everything else.
* Candidates of two words are neighbours in such a run. Every shard of the text counts the ones it has, and the sums
  tell which are frequent.
* Frequent pairs form double-array tries, which are broadcast. A shard moves all its positions through a trie together,
  one word further at each step. Where a position and the next one both end in an accepting state, the pairs overlap in
  a candidate of three words, counted like the others.

Vocabulary and tries are cut into pieces of a fixed size, so whatever is broadcast at once stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageloom.llm.text import stored
from pageloom.session import ship_package

#: Words or pairs that are broadcast at a time, and bytes of text in a shard (more if a text is longer).
PIECE, SHARD = 1_000_000, 8_000_000
#: Numbers of words in a stored row. Files and batches are buffered by rows, so long rows would take memory outside the heap.
ROW = 256
#: Bits of the lower half of a word's number in a trie, and positions that go through it together.
HALF, STEP = 9, 200_000
#: What splits a text into pieces, which phrases don't cross, and what separates the words of a piece.
STOPS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)], _KIND[list(STOPS)] = 1, 2


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some binary texts, A-Z lower-cased, and whether each is the first of its piece."""
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    data = np.frombuffer(b"".join(texts.to_pylist()).lower(), np.uint8)
    kind = _KIND[data]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    first[edges] = inside[edges]
    at = np.flatnonzero(first)
    ends = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data[inside]))
    piece = np.searchsorted(np.flatnonzero(kind == 2), at) + np.searchsorted(edges, at, "right")
    return words, np.diff(piece, prepend=-1) > 0


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """(lang, texts) with about SHARD bytes of texts of one language, from batches of lang and text."""
    for batch in batches:
        for lang in batch.column(0).unique():
            texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
            shard = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SHARD
            for k in np.unique(shard):
                yield lang.as_py(), texts.filter(pa.array(shard == k))


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, n) for all words of texts, which has lang and a binary text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in shards(batches):
            counted = split_words(part)[0].value_counts()
            columns = [pa.array([lang] * len(counted), pa.string()), counted.field("values"), counted.field("counts")]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])

    return texts.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def numbered(df: DataFrame, *keys: str) -> DataFrame:
    """Store df in order of keys and add id, each row's number from 0 in that order."""
    inside = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranges = df.repartitionByRange(df.count() // PIECE + 1, *keys).sortWithinPartitions(*keys)
    rows = stored(ranges.select("*", F.spark_partition_id().alias("range"), inside.alias("id")), "numbered")
    sizes = dict(rows.groupBy("range").count().collect())
    before = np.cumsum([0] + [sizes.get(k, 0) for k in range(max(sizes, default=0) + 1)])
    return rows.withColumn("id", F.get(F.array(*[F.lit(int(n)) for n in before]), "range") + F.col("id")).drop("range")


def in_pieces(rows: DataFrame, prepare: Callable[[pa.Table], object]) -> list:
    """Broadcast numbered rows in pieces of PIECE rows, each turned into what prepare makes of it."""
    pieces = range(0, rows.count(), PIECE)
    held = (rows.where(F.col("id").between(k, k + PIECE - 1)).orderBy("id").toArrow() for k in pieces)
    return [rows.sparkSession.sparkContext.broadcast(prepare(piece)) for piece in held]


def opened(pieces: list) -> Iterator:
    """The values of broadcast pieces, one in memory at a time: a worker would else keep all that it has read."""
    for piece in pieces:
        yield piece.value
        vars(piece).pop("_value", None)


def _by_lang(piece: pa.Table) -> dict[str, tuple[pa.Array, np.ndarray]]:
    langs = {lang: piece.filter(pc.equal(piece["lang"], lang)) for lang in piece["lang"].unique().to_pylist()}
    return {lang: (part["word"].combine_chunks(), part["id"].to_numpy()) for lang, part in langs.items()}


def in_rows(ids: np.ndarray) -> pa.Array:
    """Cut numbered texts into binary rows of about ROW numbers. Each starts with a gap, so no phrase is cut."""
    gaps = np.flatnonzero(ids < 0)
    starts = gaps[np.diff(gaps // ROW, prepend=-1) > 0]
    ends = pa.py_buffer(np.append(starts, len(ids)).astype(np.int32) * 4)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(ids)])


def joined_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The numbers in the rows of in_rows, about SHARD bytes at a time."""
    held, size = [], 0
    for batch in batches:
        for row in batch.column(0).to_pylist():
            held.append(row)
            size += len(row)
            if size >= SHARD:
                yield np.frombuffer(b"".join(held), np.int32)
                held, size = [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.int32)


def number_texts(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(ids) with the texts as 32-bit numbers of their words in vocabulary; one -1 stands for other words and stops."""
    pieces = in_pieces(vocabulary.select("lang", "word", "id"), _by_lang)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in shards(batches):
            words, first = split_words(part)
            coded = words.dictionary_encode()
            known = np.full(len(coded.dictionary), -1, np.int32)
            for piece in opened(pieces):
                if lang in piece:
                    listed, ids = piece[lang]
                    found = pc.fill_null(pc.index_in(coded.dictionary, listed), -1).to_numpy()
                    known[found >= 0] = ids[found[found >= 0]]
            ids = np.full(len(words) + np.count_nonzero(first), -1, np.int32)
            ids[np.arange(len(words)) + np.cumsum(first)] = known[coded.indices.to_numpy()]
            kept = ids[(ids >= 0) | (np.append(0, ids[:-1]) >= 0)]
            yield pa.RecordBatch.from_arrays([in_rows(kept)], names=["ids"])

    return texts.mapInArrow(run, "ids binary")


def double_array(parents: np.ndarray, symbols: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
    """One level of a double-array trie: node p has its child for symbol s in slot base[p] + s, if check says p there.

    (parents, symbols) are distinct and sorted by parent. Nodes with most children are placed first. All of about the same
    size draw their bases together; those whose children find free slots stay, and the others draw again, among more
    slots if few succeed.
    """
    nodes, begins, counts = np.unique(parents, return_index=True, return_counts=True)
    draw, size, span = np.random.default_rng(0), 2 * len(parents) + 1, int(symbols.max(initial=0)) + 1
    base, check = np.zeros(int(parents.max(initial=0)) + 1, np.int32), np.full(size + span, -1, np.int32)
    left = np.argsort(-counts, kind="stable")
    while len(left):
        now = left[: np.searchsorted(-counts[left], -(counts[left[0]] // 2), "right")]
        ends = np.cumsum(counts[now])
        edges = np.arange(ends[-1]) + np.repeat(begins[now] - ends + counts[now], counts[now])
        drawn = draw.integers(0, size, len(now))
        slots = np.repeat(drawn, counts[now]) + symbols[edges]
        free = check[slots] == -1
        check[slots[free]] = parents[edges[free]]  # of two in one slot the last one wins
        fits = np.logical_and.reduceat(free & (check[slots] == parents[edges]), ends - counts[now])
        back = free & ~np.repeat(fits, counts[now]) & (check[slots] == parents[edges])
        check[slots[back]] = -1
        base[nodes[now[fits]]] = drawn[fits]
        if 20 * np.count_nonzero(fits) < len(now):
            check = np.append(check, np.full(size // 20 + 1, -1, np.int32))
            size = len(check) - span
        left = np.concatenate([now[~fits], left[len(now) :]])
    value = np.full(len(check), -1, np.int32)
    value[base[parents] + symbols] = values
    return {"base": base, "check": check, "value": value}


def advance(level: dict[str, np.ndarray], states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The states that all these states reach by their symbols; -1 where there is none, or was none before."""
    known = (states >= 0) & (states < len(level["base"]))
    slots = level["base"][np.where(known, states, 0)] + symbols
    known &= slots < len(level["check"])
    slots[~known] = 0
    return np.where(known & (level["check"][slots] == states), level["value"][slots], -1)


def pair_trie(pairs: pa.Table) -> dict:
    """The trie of a piece of the frequent pairs, with its own numbers for the words in it.

    The second word of a pair takes two levels, one for each half of its number, since a common word has too many
    followers for one node.
    """
    a, b, ids = (pairs[c].to_numpy() for c in ("a", "b", "id"))
    words = np.unique(np.concatenate([a, b])).astype(np.int32)
    first, second = np.searchsorted(words, a), np.searchsorted(words, b)
    halves, middle = np.unique(first << 32 | second >> HALF, return_inverse=True)
    upper = double_array(halves >> 32, halves & 0xFFFFFFFF, np.arange(len(halves)))
    return {"words": words, "levels": [upper, double_array(middle, second & (1 << HALF) - 1, ids)]}


def accepted(ids: np.ndarray, tries: list) -> np.ndarray:
    """For every position of a text the frequent pair that starts there, or -1."""
    found = np.full(len(ids), -1, np.int32)
    for trie in opened(tries):
        words, (upper, lower) = trie["words"], trie["levels"]
        for k in range(0, len(ids), STEP):
            part = ids[k : k + STEP + 1]
            symbols = np.minimum(np.searchsorted(words, part), len(words) - 1)
            symbols[words[symbols] != part] = -1
            at = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
            following = symbols[at + 1]
            states = advance(upper, symbols[at], following >> HALF)
            states = advance(lower, states, following & (1 << HALF) - 1)
            found[k + at[states >= 0]] = states[states >= 0]
    return found


def count_candidates(texts: DataFrame, least: int, tries: list | None = None) -> DataFrame:
    """(a, b, n) for candidates that occur at least so often: neighbouring words a and b, or with tries of the frequent
    pairs, two pairs a and b that overlap in a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in joined_rows(batches):
            states = ids if tries is None else accepted(ids, tries)
            at = np.flatnonzero((states[:-1] >= 0) & (states[1:] >= 0))
            codes, n = np.unique(states[at].astype(np.int64) << 32 | states[at + 1], return_counts=True)
            yield from pa.table([codes, n], names=["code", "n"]).to_batches(max_chunksize=100_000)

    # shards have few candidates in common, so these are shuffled first: one large hash table a task would gain little
    found = texts.mapInArrow(run, "code long, n long").repartition("code")
    sums = found.groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return sums.select(F.shiftright("code", 32).alias("a"), F.col("code").bitwiseAND(F.lit((1 << 32) - 1)).alias("b"), "n")


def _score(both: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * both^2 / (left * right)), exact for counts of up to 16 digits."""
    a, x, y = (c.cast("decimal(16,0)") for c in (both, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000), x * y)


def collocations(docs: DataFrame, least: int = 10, top: int = 2_000, share: int = 50) -> DataFrame:
    """The best phrases of two and three words in each language.

    docs has text and lang; other columns are not read. A null text is empty, a null lang is und. Words are lower-cased
    (A-Z only), and phrases don't cross stops or line ends. Phrases that occur at least `least` times are cut in two, where
    their parts' counts l and r make a^2 / (l * r) smallest (the first such cut), and ranked by this; equal ones by their
    count a, then by bytes. A pair is left out if a frequent phrase of three words holds it and has at least share
    percent of its occurrences. Returns lang, rank, phrase, a, l, r, n (all words of the language) and score, in
    millionths. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = stored(count_words(texts), "word-counts")
    words = numbered(counted.where(F.col("n") >= least), "lang", "word")
    runs = stored(number_texts(texts, words), "numbered-texts")
    pairs = numbered(count_candidates(runs, least), "a", "b")
    triples = stored(count_candidates(runs, least, in_pieces(pairs.select("a", "b", "id"), pair_trie)), "triple-counts")

    def word(k: int) -> DataFrame:
        return words.select(F.col("id").alias(f"id{k}"), F.col("word").alias(f"word{k}"), F.col("n").alias(f"n{k}"), F.col("lang").alias(f"lang{k}"))

    named = pairs.withColumnsRenamed({"a": "id1", "b": "id2"}).join(word(1), "id1").join(word(2).drop("lang2"), "id2")
    named = stored(named.select("id", "n", F.col("lang1").alias("lang"), "word1", "word2", "n1", "n2"), "named-pairs")
    longer = triples.select(F.explode(F.array("a", "b")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("longer"))
    alone = named.join(longer, "id", "left").where(F.coalesce(100 * F.col("longer") < share * F.col("n"), F.lit(True)))
    two = alone.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"), F.col("n2").alias("r"))
    two = two.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))

    head = named.select(F.col("id").alias("a"), "lang", "word1", F.col("n1").alias("n_first"), F.col("n").alias("n_head"))
    tail = named.select(F.col("id").alias("b"), "word1", "word2", F.col("n2").alias("n_last"), F.col("n").alias("n_tail"))
    three = triples.join(head, "a").join(tail.withColumnRenamed("word1", "middle"), "b")
    cuts = [F.struct(_score(F.col("n"), F.col(x), F.col(y)).alias("score"), F.lit(k).alias("k"), F.col(x).alias("l"), F.col(y).alias("r"))
            for k, (x, y) in enumerate([("n_first", "n_tail"), ("n_head", "n_last")])]
    phrase = F.concat_ws(" ", "word1", "middle", "word2").alias("phrase")
    three = three.select("lang", phrase, F.col("n").alias("a"), F.least(*cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = two.unionByName(three).withColumn("rank", rank).where(F.col("rank") <= top)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
