"""One function per job over the tables of a folder: job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.llm import byte_bpe, exact_dedup, mixing, phrases, quality_model, quality_rules, shards, simhash, site_tree, token_shards, warc_zip
from pageloom.llm.text import stored
from pageloom.session import new_output_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """A vocabulary, by default the multilingual one in the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list the records; payloads found in full are digested anew."""
    pages = table(spark, data_dir, "pages")
    records = warc_zip.archive_round_trip(spark, pages)
    key = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(key),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(key),
    )


def training_order(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Write all documents as token shards in training order, under the shared folder, and list their places there."""
    folder = new_output_dir(spark, "training-tokens")
    return token_shards.write_token_shards(table(spark, data_dir, "documents"), ranks(rank_file), folder)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return site_tree.main_text(table(spark, data_dir, "pages"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints of three-word shingles, linked within two bits."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, its place there, and its shard if there were nine."""
    return shards.assign_shards(table(spark, data_dir, "documents"), shards=8)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model learnt from the labels of those not held out."""
    docs = table(spark, data_dir, "documents")
    model = quality_model.learn_quality(docs, table(spark, data_dir, "labels"))
    return quality_model.score_quality(docs, model, least=0.3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    mixed = mixing.mix(table(spark, data_dir, "documents"))
    return mixed.withColumn("taken", F.col("size") * F.col("copies")).drop("copies")


def token_ids(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document and decode its ids again; returns counts and SHA-256 digests of both."""
    vocabulary = ranks(rank_file)
    encoded = byte_bpe.encode_documents(table(spark, data_dir, "documents"), vocabulary)
    decoded = byte_bpe.decode_documents(encoded, vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, with cutoffs proven on the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = stored(quality_rules.add_statistics(docs).drop("text"), "rule-statistics")
    cutoffs = quality_rules.proven_cutoffs(counted.join(table(spark, data_dir, "labels").select("doc_id", "quality"), "doc_id"))
    return quality_rules.judge(counted, stored(cutoffs, "rule-cutoffs")).drop(*quality_rules.CUTOFFS)


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the document of each group that stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))



def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return phrases.collocations(table(spark, data_dir, "documents"))
