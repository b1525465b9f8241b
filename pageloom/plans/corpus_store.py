"""The labelled corpus stored by page id, so that jobs can join records and labels repeatedly without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.plans import common as C
from pageloom.session import new_output_dir
from pageloom.sources.bucketed import part_of, read_bucketed, write_bucketed


def store_corpus(spark: SparkSession, data_dir: str, folder: str, parts: int = 16) -> tuple[DataFrame, DataFrame]:
    """Write current records and all de-duplicated labels into folder, both in the same parts by id; returns the
    stored tables. Which part an id takes depends on the id and the number of parts alone."""
    tables = {"records": C.current_records(spark, data_dir), "labels": C.deduped_labels(spark, data_dir)}
    return tuple(write_bucketed(df.repartition(parts, "id"), f"{folder}/{name}", "id", parts) for name, df in tables.items())


def open_corpus(spark: SparkSession, folder: str, parts: int = 16) -> tuple[DataFrame, DataFrame]:
    """The records and labels that store_corpus wrote, in this session or an earlier one."""
    schemas = {name: spark.read.parquet(f"{folder}/{name}").schema for name in ("records", "labels")}
    return tuple(read_bucketed(spark, f"{folder}/{name}", schema, "id", parts) for name, schema in schemas.items())


def join_in_place(records: DataFrame, labels: DataFrame) -> DataFrame:
    """All stored records with the columns of their label row, each part joined where it lies."""
    return records.join(labels.hint("merge"), "id", "left")


def labelled_corpus_store(spark: SparkSession, data_dir: str, parts: int = 16, out_dir: str | None = None) -> DataFrame:
    """Store the labelled corpus and read it back: every record's id, the part that holds it, and its label if any."""
    folder = out_dir or new_output_dir(spark, "labelled_corpus")
    store_corpus(spark, data_dir, folder, parts)
    return join_in_place(*open_corpus(spark, folder, parts)).select("id", part_of("id", parts).alias("part"), "label")
