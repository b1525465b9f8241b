"""Mixing sources to target weights, exact to the word where document lengths allow it.

A source's target is met by whole passes over it plus a part of one more pass. That part is a subset-sum
problem: choose documents whose lengths add up to what is left. Documents of equal length are
interchangeable, so it is solved on the counts of documents by exact length: an even share of every length but
the shortest first, then more of the longest that still fit, and a bounded-knapsack table for the last few thousand
words, which finds the nearest sum on either side. Which documents of a length are taken is decided by a seeded hash of their ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageloom.llm.text import row_key, stored, word_count
from pageloom.session import ship_package

WEIGHTS = (3.0, 1.0, 2.0)
#: Words that the knapsack table covers at least; three times the longest text if that's more.
TABLE_WORDS = 1 << 16
#: Documents of one source and length that are ordered together; larger groups are ordered in parts.
GROUP_ROWS = 4_096


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to budget, or as near to it as found."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    table = max(TABLE_WORDS, 3 * int(lengths.max()))
    even = max(0, budget - 4 * table)  # so that documents of all lengths are left to choose among
    taken = np.array([int(c) * even // total for c in counts], np.int64)
    rising = np.argsort(lengths)
    taken[rising[np.cumsum((lengths * counts)[rising]) <= table // 4]] = 0  # short documents close the last gaps
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        if left <= table:
            break
        more = min(int(counts[i] - taken[i]), (left - table // 2) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    size = left + int(lengths[taken < counts].max())  # the nearest sum above left is at most one document away
    via = np.full(size + 1, -1)  # item by which a sum was first reached; items are 1, 2, 4 ... documents of a length
    via[0], items = 0, [(0, 0)]
    for i in rising:
        spare, step = int(counts[i] - taken[i]), 1
        while spare and lengths[i] * step <= size and via[left] < 0:
            step = min(step, spare)
            jump = int(lengths[i]) * step
            if jump > size:
                break
            new = np.flatnonzero((via[jump:] < 0) & (via[:-jump] >= 0)) + jump
            via[new] = len(items)
            items.append((i, step))
            spare, step = spare - step, step * 2
    sums = np.flatnonzero(via >= 0)
    at = int(sums[np.abs(sums - left).argmin()])  # of two equally near, the one below
    while at:
        i, step = items[via[at]]
        taken[i] += step
        at -= int(lengths[i]) * step
    return taken


def source_targets(sizes: DataFrame, share: float = 1.5, weights: Sequence[float] = WEIGHTS, most: float = 2.0) -> DataFrame:
    """Words to take from each source: source_key, source_size, target. sizes has source_key, source and size.

    Sources by code point, null last, get the weights in turn and share that part of all words; a target stops at
    most times its source's size and the rest is shared anew. With sources ordered by how early they fill up, a
    source is full exactly if it fills at the rate that remains after those before it.
    """
    sources = sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most).alias("limit"),
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before, on = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(on)
    rated = weighed.withColumn("rate", rate).withColumn("full", F.col("limit") <= F.col("weight") * F.col("rate"))
    level = F.max(F.when(~F.col("full"), F.col("rate"))).over(Window.partitionBy())
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level)
    return rated.select("source_key", "source_size", target.alias("target"))


def mix(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = WEIGHTS, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Decide how often each document is taken so that sources reach their targets.

    Returns for every row doc_id, size (words of the text; null: 0), source_size, target (of its source) and copies,
    between 0 and most rounded up. Only doc_id, source and text are read. The same rows and seed give the same copies;
    repeated rows are told apart arbitrarily but counted exactly. Sources without words take nothing.
    """
    ship_package(docs.sparkSession)
    key = F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("+"), F.col("source").cast("string")))
    sizes = stored(
        docs.select("doc_id", F.col("source").cast("string").alias("source"), key.alias("source_key"), word_count(F.col("text")).alias("size")),
        "mix-sizes",
    )
    targets = stored(source_targets(sizes, share, weights, most), "mix-targets")
    lengths = sizes.groupBy("source_key", "size").agg(F.count("*").alias("n")).join(targets, "source_key")

    def plan(source: pd.DataFrame) -> pd.DataFrame:
        total, budget = int(source["source_size"].iloc[0]), round(source["target"].iloc[0])
        passes, rest = divmod(budget, total) if total else (0, 0)
        worded = source["size"].to_numpy() > 0
        more = np.zeros(len(source), np.int64)
        if rest:
            more[worded] = fit_budget(source["size"].to_numpy()[worded], source["n"].to_numpy()[worded], rest)
        return source.assign(passes=passes, more=more)

    planned = stored(
        lengths.groupBy("source_key").applyInPandas(
            plan, "source_key string, size long, n long, source_size long, target double, passes long, more long"
        ),
        "mix-plan",
    )
    order = F.xxhash64(F.lit(seed), "doc_id")
    parts = F.ceil(F.col("n") / GROUP_ROWS)
    placed = sizes.join(planned, ["source_key", "size"]).withColumn("order", order).withColumn(
        "part", F.floor(F.shiftrightunsigned(order, 33) * parts / F.lit(float(1 << 31)))
    )
    group = ["source_key", "size", "part"]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("order", "doc_id"))
    before = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.where(F.col("n") > GROUP_ROWS).groupBy(*group).agg(F.count("*").alias("rows"))
    offsets = offsets.select(*group, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    ranked = placed.withColumn("rank", rank).join(offsets, group, "left")
    extra = (F.col("rank") + F.coalesce("offset", F.lit(0)) <= F.col("more")).cast("long")
    return ranked.select("doc_id", "size", "source_size", "target", (F.col("passes") + extra).alias("copies"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of docs as often as the mix takes them, all columns kept. A text should occur once under its doc_id, or
    without one; rows that share both are all taken as often as the one taken most. Texts without words are never taken."""
    mixed = mix(docs.select(row_key().alias("doc_id"), "source", "text"), **settings).where("copies > 0 AND size > 0")
    copies = mixed.groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").cast("int").alias("copies"))
    joined = docs.select(row_key().alias("key"), F.struct("*").alias("row")).join(copies, "key")
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
