"""Stable sharding: a document's shard follows from its key and the number of shards alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps followed per key. A key jumps about ln(shards) times, so more than this never happens in practice;
#: the law below holds for any number.
JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 .. shards-1 of a key by jump consistent hashing.

    A key has one fixed increasing sequence of shards, 0 first; from shard b it jumps to x or beyond
    with chance (b + 1) / x, drawn from a hash of the key and b. Its shard is the last one of the
    sequence below the number of shards. So shards are even, no ring table is kept, and when shards
    are appended a key stays or moves into a new shard. Equal keys, null included, go together.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + F.lit(1)
        beyond = F.floor((at["next"] + F.lit(1)) * F.lit(float(1 << 31)) / draw)
        return F.when(
            at["next"] < F.lit(shards), F.struct(at["next"].alias("shard"), beyond.alias("next"))
        ).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, JUMPS)))
    return F.aggregate(steps, start, jump, lambda at: at["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int = 8, rows_per_task: int = 250_000) -> DataFrame:
    """Give every document a shard by its doc_id and a place (slot, gapless from 0) in that shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; null counts as empty), text_crc32, law
    ('key'), shard, slot, and grown_shard, the shard it would have with one shard more. Other columns
    are not read. Places follow a hash of the doc_id; each shard is ordered in parts of about
    rows_per_task rows, whose offsets come from their counts, so that no task holds a whole shard.
    Repeated rows get places of their own.
    """
    parts = max(1, docs.count() // (shards * rows_per_task))
    key, text = F.col("doc_id"), F.coalesce("text", F.lit(""))
    order = F.xxhash64(F.lit("slot"), key)
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shard(key, shards).alias("shard"),
        jump_shard(key, shards + 1).alias("grown_shard"),
        order.alias("order"),
        F.floor(F.shiftrightunsigned(order, 33) * F.lit(parts) / F.lit(float(1 << 31))).cast("int").alias("part"),
    )
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "part").orderBy("order", "doc_id", "text_crc32", "size")
    ranked = placed.withColumn("place", F.row_number().over(inside) - 1)
    return ranked.join(F.broadcast(offsets) if shards * parts <= 100_000 else offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("offset") + F.col("place")).cast("long").alias("slot"), "grown_shard",
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write all columns of docs under path, one folder shard=N per shard."""
    docs.withColumn("shard", jump_shard(F.col("doc_id"), shards)).write.partitionBy("shard").parquet(path)
