"""Document fingerprints: bottom-k sketches of word-shingle hashes, in DataFrame functions throughout.

A sketch is the sorted array of the k smallest distinct shingle hashes of a text. Sketches of parts merge
into the sketch of the whole, and two of them estimate how alike their texts are, how much of one lies in
the other, and how many distinct shingles there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageloom.llm.text import let, shingle_hashes, words

K = 128
SHINGLE_WORDS = 5


def add_sketch(docs: DataFrame, text: str, sketch: str, k: int = K, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add the column sketch for the column text, which is read whole.

    A text with fewer words than a shingle is one shingle; one without words, or null, has an empty sketch.
    Equal texts have equal sketches.
    """
    hashed = let(F.transform(words(F.col(text)), lambda w: F.xxhash64(w)), lambda w: F.when(
        F.size(w) >= shingle, shingle_hashes(w, shingle)
    ).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.slice(w, 1, 0)))
    return docs.withColumn(sketch, F.slice(F.sort_array(F.array_distinct(hashed)), 1, k))


def merged(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_sketches(df: DataFrame, keys: list[str], sketch: str, k: int = K) -> DataFrame:
    """One sketch per group of keys, merged from any number of rows; each task first keeps k hashes per group."""
    hashes = df.select(*keys, F.explode(sketch).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))
    smallest = hashes.withColumn("_rank", rank).where(F.col("_rank") <= k)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all shingles of both, 0 to 1; 1 for two empty sketches."""
    union = merged(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(common / F.size(union))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    share = (F.element_at(a, k).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(F.lit(k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; 1 where a has none."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(sketch: Column) -> Column:
    """A sketch as one string, 16 hex digits per hash; equal exactly for equal sketches."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
