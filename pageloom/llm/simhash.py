"""SimHash near-duplicate detection with a Gray-ordered hierarchical index.

Each text becomes a 64-bit fingerprint of its word shingles; fingerprints that differ in few bits
are linked, and linked documents form groups. The search for links never compares all pairs:

* Equal fingerprints are one entry. Two entries within d bits agree on at least one of d + 1 blocks
  of bits, so each entry goes, once per block, to the group of entries that share that block.
* A task sorts its entries by Gray rank, which puts codes with long shared patterns next to each
  other, and factors the bits that neighbours share into upper nodes of a tree. Walking pairs of
  nodes from the top, the differences between their shared bits already bound the distance below;
  a pair of nodes whose bound is too large is dropped with everything under it.
* A block value shared by very many entries would overload one task. Its entries are linked through
  the codes one flip (or fewer) away instead: two codes within two bits meet in at least one such
  code, and no code has more than 65 of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.llm.components import connected_components
from pageloom.llm.text import row_key, stored
from pageloom.session import ship_package

FAN = 8
#: Entries that one index holds at a time, and block groups above which the one-flip codes take over.
INDEX_ROWS = 100_000
LARGEST_GROUP = 4_096


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Unsigned 64-bit SimHash of a text: a bit is 1 if it is set in over half the shingle hashes.

    A-Z is lower-cased; shingles are runs of words joined by a space, repeats included. A text with
    fewer words is one shingle; one without words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ones, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, n, 50_000):
        part = words[start : start + 50_000 + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), seed) for g in grams), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, code) for every row of docs; code is the fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], names=["doc_id", "code"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("code", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union the sets of i and j elementwise; root maps every element to its set's smallest."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def index_links(codes: np.ndarray, max_bits: int, same: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Links (code, representative) that join all distinct codes within max_bits of each other and
    equal in the bits of same: one per code that is not its set's representative."""
    codes = codes[np.argsort(gray_rank(codes), kind="stable")]
    levels = [(codes, codes)]
    while len(levels[-1][0]) > FAN:
        starts = np.arange(0, len(levels[-1][0]), FAN)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], starts), np.bitwise_or.reduceat(levels[-1][1], starts)))
    root, children, same = np.arange(len(codes)), np.arange(FAN), np.uint64(same)
    stack = [(len(levels) - 1, *np.triu_indices(len(levels[-1][0])))]
    while stack:
        level, i, j = stack.pop()
        if len(i) > INDEX_ROWS:
            stack += [(level, i[k : k + INDEX_ROWS], j[k : k + INDEX_ROWS]) for k in range(0, len(i), INDEX_ROWS)]
            continue
        every, some = levels[level]
        varied = (every[i] ^ some[i]) | (every[j] ^ some[j])
        apart = (every[i] ^ every[j]) & ~varied
        near = (np.bitwise_count(apart) <= max_bits) & ((apart & same) == 0)
        i, j = i[near], j[near]
        if level == 0:
            root = _merge(root, i, j)
        elif len(i):
            below = len(levels[level - 1][0])
            left = np.repeat((i[:, None] * FAN + children), FAN, axis=1).ravel()
            right = np.tile((j[:, None] * FAN + children), (1, FAN)).ravel()
            inside = (left <= right) & (right < below)
            stack.append((level - 1, left[inside], right[inside]))
    moved = root != np.arange(len(codes))
    return codes[moved], codes[root[moved]]


def _blocks(max_bits: int) -> list[int]:
    """Masks of max_bits + 1 blocks that cover the 64 bits."""
    edges = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def link_codes(codes: DataFrame, max_bits: int = 2, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Edges (a, b) whose components are those of all distinct codes within max_bits of each other."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    ship_package(codes.sparkSession)
    masks = _blocks(max_bits)
    entries = codes.select("code").distinct().select(
        "code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("block", "part")
    )
    groups = entries.groupBy("block", "part").agg(F.count("*").alias("n")).where("n > 1")
    entries = stored(entries.join(groups, ["block", "part"]), "fingerprint-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> pa.RecordBatch:
            block, code = table["block"].to_numpy(), table["code"].to_numpy().astype(np.int64).view(np.uint64)
            found = [index_links(code[block == k], max_bits, m) for k, m in enumerate(masks)]
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(map(len, held)) >= INDEX_ROWS:
                table = pa.concat_tables(held)
                part, block = table["part"].to_numpy(), table["block"].to_numpy()
                cut = int(np.argmax((part == part[-1]) & (block == block[-1])))  # the last group may go on
                if cut:
                    yield links(table.slice(0, cut))
                held = [table.slice(cut)]
        if held:
            yield links(pa.concat_tables(held))

    usual = entries.where(F.col("n") <= largest_group).select("block", "part", "code")
    near = usual.repartition("block", "part").sortWithinPartitions("block", "part").mapInArrow(search, "a long, b long")
    if max_bits == 0 or not entries.where(F.col("n") > largest_group).take(1):
        return near
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << k)) for k in range(64)])
    dense = entries.where(F.col("n") > largest_group).select("code").distinct()
    balls = dense.select("code", F.explode(F.transform(flips, lambda f: F.col("code").bitwiseXOR(f))).alias("meet"))
    if max_bits == 1:
        balls = balls.join(dense.select(F.col("code").alias("meet")), "meet", "left_semi")
    met = balls.groupBy("meet").agg(F.collect_list("code").alias("codes")).where(F.size("codes") > 1)
    return near.union(met.select(F.explode("codes").alias("a"), F.array_min("codes").alias("b")).where("a <> b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most max_bits differing bits.

    docs has doc_id and text; other columns are not read. Returns doc_id, fingerprint (16 hex digits)
    and component_id, the smallest doc_id of the group, for every row, repeated rows included. Null
    and blank texts share fingerprint zero. A null doc_id is kept and never names a group, unless
    the group has no other id. An empty table gives an empty result.
    """
    coded = stored(add_fingerprints(docs, shingle), "fingerprints")
    roots = connected_components(link_codes(coded, max_bits))
    first = stored(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), "fingerprint-first")
    root = F.coalesce("b", "code").alias("root")
    linked = first.join(roots.withColumnRenamed("a", "code"), "code", "left").select("code", "first_id", root)
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = stored(linked.join(smallest, "root").select("code", "component_id"), "fingerprint-groups")
    return coded.join(names, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of docs that represent their near-duplicate group: one row each, all columns kept.

    It is the row with the smallest doc_id; one without an id stands for its group only if no row there has one.
    Unlike texts are all kept, also if they share an id or have none.
    """
    groups = near_duplicate_groups(docs.select(row_key().alias("doc_id"), "text"), shingle, max_bits)
    kept = groups.select(F.col("component_id").alias("key")).distinct()
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
