"""Spelling variants: words one edit away from a far more frequent word.

A word becomes a vector of letter counts. One inserted or deleted letter changes it by 1 in L1 distance, a replaced one
by 2 at most, so words near each other are found by range searches in k-d trees of these vectors, one search for each
pair of lengths that can be near: (7, 7), (7, 8), (8, 8) and so on. Pairs of tree nodes whose boxes are more than 2
apart are dropped with all below them; of the pairs of words that are left, the order of letters decides.

To spread the search, letters are dealt into three groups. Vectors at most 2 apart are equal in one group at least, so
words meet by what they have of a group, and a pair counts only for the first group that it agrees in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.llm.text import stored
from pageloom.session import ship_package

#: Letters by how common they are, so that every third one makes groups of equal weight; others share six more places.
LETTERS = "etaoinshrdlucmfwypvbgkjqxz"
PLACES, GROUPS, LEAF = 32, 3, 16
#: Rows that a search task has on average, and numbers that it compares at a time.
TASK_ROWS, AT_ONCE = 50_000, 4_000_000


def letter_runs(docs: DataFrame, least: int) -> DataFrame:
    """(doc_id, run, n) for every maximal run of at least so many letters in a text, with its occurrences there.

    Letters are A-Z, lower-cased, a-z and U+00C0 to U+00FF. A null text has none.
    """
    letters = re.compile(f"[a-z\u00c0-\u00ff]{{{least},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ((t.as_py() or b"").lower().decode("utf-8", "replace") for t in batch.column(1))
            found = [Counter(letters.findall(t)) for t in texts]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
            runs, times = (pa.array(list(chain.from_iterable(x)), t) for x, t in ((found, pa.string()), ([f.values() for f in found], pa.int64())))
            yield pa.RecordBatch.from_arrays([ids, runs, times], names=["doc_id", "run", "n"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("run", T.StringType()), T.StructField("n", T.LongType())])
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)


def _codes(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    codes = np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)
    return codes.astype(np.min_scalar_type(codes.max(initial=0)))


_PLACE = np.full(0x110000, 0, np.uint8)
_PLACE[:] = len(LETTERS) + np.arange(0x110000) % (PLACES - len(LETTERS))
_PLACE[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
_GROUP = [[sum(15 << 4 * (p % 16) for p in range(g, PLACES, GROUPS) if p // 16 == half) for half in (0, 1)] for g in range(GROUPS)]
_GROUP = np.array(_GROUP, np.uint64)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Count vectors as two 64-bit numbers a word: each letter has four bits, as many of them set as it occurs.

    Distances are then numbers of differing bits; letters beyond the fourth of a kind can only make them smaller.
    """
    n = len(codes)
    cells = _PLACE[codes] + PLACES * np.arange(n)[:, None]
    counts = np.minimum(np.bincount(cells.ravel(), minlength=n * PLACES), 4).astype(np.uint64)
    bits = ((np.uint64(1) << counts) - np.uint64(1)) << np.tile(np.arange(16, dtype=np.uint64) * np.uint64(4), 2 * n)
    return np.bitwise_or.reduce(bits.reshape(n, 2, 16), axis=2)


def _tree(vectors: np.ndarray, group: int) -> tuple[np.ndarray, list[tuple[np.ndarray, list]]]:
    """A k-d tree: the order of its rows, and from the leaves up each level's first rows and its boxes' two corners.

    Each node is halved at the median of the letter that varies most in it, letters of the group first, since near words
    are equal in those; node k has the children 2k and 2k + 1.
    """
    order, n, levels = np.arange(len(vectors)), len(vectors), []
    counts = np.bitwise_count(vectors[:, :, None] & (np.uint64(15) << np.arange(0, 64, 4, dtype=np.uint64))).reshape(n, PLACES)
    edges = np.array([0, n])
    while True:
        levels.append(edges[:-1])
        sizes = np.diff(edges)
        if sizes.max() <= LEAF:
            break
        here = counts[order].astype(np.float32)
        mean = np.add.reduceat(here, edges[:-1]) / sizes[:, None]
        spread = np.add.reduceat(here * here, edges[:-1]) / sizes[:, None] - mean * mean
        spread[:, group::GROUPS] *= 1_000
        node = np.repeat(np.arange(len(sizes)), sizes)
        order = order[np.lexsort((counts[order, spread.argmax(1)[node]], node))]
        edges = np.sort(np.concatenate([edges, edges[:-1] + sizes // 2]))
    halves = [np.ascontiguousarray(vectors[order, k]) for k in (0, 1)]
    boxes = [(starts, [(np.bitwise_and.reduceat(h, starts), np.bitwise_or.reduceat(h, starts)) for h in halves]) for starts in levels]
    return order, [(np.arange(n), [(h, h) for h in halves]), *reversed(boxes)]


def _gap(box_a: tuple, i: np.ndarray, box_b: tuple, j: np.ndarray) -> list[np.ndarray]:
    """Bits in which all below nodes i differ from all below nodes j, as two numbers each."""
    return [(low_a[i] & ~high_b[j]) | (low_b[j] & ~high_a[i]) for (low_a, high_a), (low_b, high_b) in zip(box_a, box_b)]


def _within(gap: list[np.ndarray], group: int) -> np.ndarray:
    """Whether none of these bits belongs to a group of letters."""
    return (gap[0] & _GROUP[group, 0]) | (gap[1] & _GROUP[group, 1]) == 0


def close_pairs(a: np.ndarray, b: np.ndarray | None, group: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of a and b whose vectors are at most 2 apart and equal in group, but in none before it.

    Without b, pairs within a, each once.
    """
    (order_a, tree_a), (order_b, tree_b) = _tree(a, group), _tree(a if b is None else b, group)
    top_a, top_b = len(tree_a) - 1, len(tree_b) - 1
    stack = [(top_a, top_b, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        la, lb, i, j = stack.pop()
        if len(i) > AT_ONCE // 16:
            half = len(i) // 2
            stack += [(la, lb, i[:half], j[:half]), (la, lb, i[half:], j[half:])]
            continue
        gap = _gap(tree_a[la][1], i, tree_b[lb][1], j)
        near = np.flatnonzero((np.bitwise_count(gap[0]) + np.bitwise_count(gap[1]) <= 2) & _within(gap, group))
        i, j = i[near], j[near]
        if la == 0 and lb == 0:
            first = np.ones(len(i), bool)
            for g in range(group):
                first &= ~_within(gap, g)[near]
            yield order_a[i[first]], order_b[j[first]]
        elif len(i):
            if la >= lb:
                i, j = _below(tree_a, la, i, j)
                la -= 1
            else:
                j, i = _below(tree_b, lb, j, i)
                lb -= 1
            if b is None and la == lb:
                i, j = i[keep := (i < j) | ((i == j) & (la > 0))], j[keep]
            stack.append((la, lb, i, j))


def _below(tree: list, level: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace nodes i by their children, each with its partner of j."""
    if level > 1:
        return np.repeat(2 * i, 2) + np.tile([0, 1], len(i)), np.repeat(j, 2)
    starts = np.append(tree[1][0], len(tree[0][0]))
    sizes = starts[i + 1] - starts[i]
    return np.repeat(starts[i] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), np.repeat(j, sizes)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of code points differ by one edit; those of b are as long as those of a or longer by one."""
    if a.shape == b.shape:
        return (a != b).sum(1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= a.shape[1]


def place_words(words: DataFrame, tasks: int) -> DataFrame:
    """A row for each group and pair of lengths that a word takes part in, with the task where it meets its like."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = np.array(batch.column(0).to_pylist(), object)
            lengths = np.array([len(t) for t in texts], np.int64)
            for length in np.unique(lengths).tolist():
                at = pa.array(np.flatnonzero(lengths == length))
                vectors = letter_counts(_codes(list(texts[lengths == length]), length))
                for group in range(GROUPS):
                    shared = (vectors & _GROUP[group]) * np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
                    mixed = shared[:, 0] ^ (shared[:, 1] >> np.uint64(7))
                    for shorter in (length - 1, length):
                        salt = np.uint64((shorter * GROUPS + group) * 0x165667B19E3779F9 % (1 << 64))
                        task = ((mixed + salt) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)) % np.uint64(tasks)
                        kind = np.full(len(at), shorter * GROUPS + group, np.int32)
                        columns = [pa.array(task.astype(np.int32)), pa.array(kind), batch.column(0).take(at), batch.column(1).take(at)]
                        yield pa.RecordBatch.from_arrays(columns, names=["task", "kind", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "task int, kind int, word string, n long")


def search(met: pa.Table) -> pa.Table:
    """Near words within one task's rows: for every word how many, and the most frequent one with its count."""
    found = []
    kinds = met["kind"].to_numpy()
    for kind in np.unique(kinds).tolist():
        shorter, group = divmod(kind, GROUPS)
        part = met.filter(pa.array(kinds == kind)).sort_by("word")
        words, n = np.array(part["word"].to_pylist(), object), part["n"].to_numpy()
        lengths = np.array([len(w) for w in words])
        rows = [np.flatnonzero(lengths == shorter), np.flatnonzero(lengths == shorter + 1)]
        if not len(rows[0]):
            continue
        codes = [_codes(list(words[r]), shorter + k) for k, r in enumerate(rows)]
        vectors = [letter_counts(c) for c in codes]
        pairs = []
        for k in (0, 1):
            if not len(rows[k]) or (k == 0 and len(rows[0]) < 2):
                continue
            for i, j in close_pairs(vectors[0], vectors[1] if k else None, group):
                step = max(1, AT_ONCE // (shorter + 1))
                for s in range(0, len(i), step):
                    a, b = i[s : s + step], j[s : s + step]
                    near = one_edit(codes[0][a], codes[k][b])
                    pairs.append((rows[0][a[near]], rows[k][b[near]]))
        if not pairs:
            continue
        a, b = (np.concatenate(x) for x in zip(*pairs))
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((b, -n[b], a))
        one, first, times = np.unique(a[order], return_index=True, return_counts=True)
        best = b[order][first]
        found.append(pa.table({"word": words[one].tolist(), "n_near": times, "near_n": n[best], "near": words[best].tolist()}))
    empty = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])
    return pa.concat_tables([empty.empty_table(), *(t.cast(empty) for t in found)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for the words that have others one edit away: how many there are, and the most
    frequent of them; of equally frequent ones, the first by code points. words has distinct words and their counts n."""
    ship_package(words.sparkSession)
    tasks = words.count() * 2 * GROUPS // TASK_ROWS + 1
    found = place_words(words, tasks).groupBy("task").applyInArrow(search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    grouped = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return grouped.select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Tell for every word which more frequent word it is a variant of.

    words has distinct words, not null, and their counts n. A word's form is its most frequent near word if that has at least ratio times its
    count; root is the last word reached by following forms. Returns word, form, root, n, n_near and form_n; form and
    form_n are null for a word that is no variant. An empty table gives an empty result.
    """
    is_form = F.col("near_n") >= ratio * F.col("n")
    near = words.select("word", "n").join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    near = stored(near, "near-words")
    roots = stored(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-roots")
    while True:  # each step doubles the links followed, and counts grow along them, so few steps are needed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-roots")
        roots = longer.drop("further")
        if not longer.where("further IS NOT NULL").take(1):
            break
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
