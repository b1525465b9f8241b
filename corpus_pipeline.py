"""Prepare a training corpus: drop poor and near-duplicate documents, mix the sources, and turn texts into tokens.

Each stage is (name, function); a function takes (spark, docs, sf_dir), where docs has the columns of the documents
table and sf_dir is the folder of all tables, and returns what it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.llm import byte_bpe, mixing, quality_model, quality_rules, simhash
from pageloom.llm.jobs import ranks, table
from pageloom.llm.text import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model doesn't reject. Each row is judged by its text, whatever its id; a null
    text counts as empty."""
    model = quality_model.learn_quality(docs, table(spark, sf_dir, "labels"))
    scored = docs.select(*COLUMNS, quality_model.text_statistics(docs).alias("stats"))
    return scored.where(model.score(scored["stats"]) >= 0.3).select(*COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules. Null and empty texts have too few words; repeated rows are all kept
    or all dropped."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality")
    counted = stored(quality_rules.add_statistics(docs.select(*COLUMNS)), "rule-statistics")
    labelled = counted.drop("text", "lang", "source", "n_chars").join(labels, "doc_id")
    cutoffs = stored(quality_rules.proven_cutoffs(labelled), "rule-cutoffs")
    return quality_rules.judge(counted, cutoffs).where("kept").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest doc_id, or one without an id where no
    other is there. Rows equal in id and text are one document."""
    return simhash.one_per_group(docs.select(*COLUMNS), shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice. Documents without a
    source are a source of their own; those without words are never taken."""
    return mixing.mixed_documents(docs.select(*COLUMNS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers, with the vocabulary in TOKENIZER_DIR.
    A null or empty text has none; every row is kept."""
    return byte_bpe.encode_documents(docs, ranks())


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
