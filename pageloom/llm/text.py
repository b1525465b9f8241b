"""Column helpers shared by the text jobs: words, sizes, and tables stored between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageloom.session import new_output_dir

#: The six ASCII white-space characters that separate words; every other character belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def row_key() -> Column:
    """Tells documents apart by doc_id and text, since ids can be null or repeated; rows without an id sort last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.unhex(F.sha2("text", 256)).alias("digest"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df under the cluster's shared folder and return the frame that reads it back.

    Later steps then start from files that every executor can read, whatever executors are lost,
    and the planner knows the table's true size.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use) -> Column:
    """use(value), with value computed once however often use refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def joint_hashes(hashes: Column, apart: int, others: Column | None = None) -> Column:
    """Element i is the joint hash of hashes[i] and (others or hashes)[i + apart]; as long as pairs exist."""

    def pairs(a: Column, b: Column) -> Column:
        n = F.greatest(F.lit(0), F.least(F.size(a), F.size(b) - F.lit(apart)))
        return F.zip_with(F.slice(a, F.lit(1), n), F.slice(b, F.lit(1 + apart), n), lambda x, y: F.xxhash64(x, y))

    return let(hashes, lambda a: pairs(a, a if others is None else others))


def shingle_hashes(hashed_words: Column, words_each: int) -> Column:
    """Hashes of all runs of words_each words, from the words' own hashes: runs of 1, 2, 4, 8 ... are doubled
    and topped up word by word, so a hash costs a few steps whatever the length."""
    length, runs = 1, hashed_words
    while 2 * length <= words_each:
        runs, length = joint_hashes(runs, length), 2 * length
    while length < words_each:
        runs, length = joint_hashes(runs, length, hashed_words), length + 1
    return runs
