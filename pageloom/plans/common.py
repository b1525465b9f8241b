"""Inputs shared by many jobs, each built lazily from the raw tables under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.operators import labels as L
from pageloom.operators import records as R
from pageloom.sources.record_store import OUTPUT, RecordStore
from pageloom.sources.tables import read_table

#: Session setting with the folder of a table that page_records_upsert or incremental_page_ingest keeps.
RECORDS_TABLE = "pageloom.records.table"


def page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page_files table under data_dir, with its declared schema."""
    return read_table(spark, data_dir, "page_files")


def stored_records(spark: SparkSession) -> DataFrame | None:
    """The current records of the table that the session setting RECORDS_TABLE names, if it names one."""
    table = spark.conf.get(RECORDS_TABLE, None)
    return RecordStore(spark, table).current().select(OUTPUT) if table else None


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per file id: the latest fetch, parsed (see operators.records), or the stored records if there are any."""
    stored = stored_records(spark)
    return R.current_records(page_files(spark, data_dir)) if stored is None else stored


def current_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and url of every record that current_records returns; nothing is parsed for it."""
    stored = stored_records(spark)
    return R.current_urls(page_files(spark, data_dir)) if stored is None else stored.select("id", "url")


def parsed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid label rows (id, label) of page_labels; headers and malformed rows left out."""
    return L.parse_labels(read_table(spark, data_dir, "page_labels"))


def deduped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled id: label (null on conflict), row count, conflict flag, and whether it has a record."""
    stored = stored_records(spark)
    return L.dedupe_labels(parsed_labels(spark, data_dir), page_files(spark, data_dir) if stored is None else stored)


def labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records joined to their non-null deduplicated label."""
    return L.labelled_records(current_records(spark, data_dir), deduped_labels(spark, data_dir))
