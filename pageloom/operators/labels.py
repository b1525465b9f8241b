"""Label rows: parse the label CSV rows, set malformed rows aside, reduce to one label per page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions.text import id_from_path, strip_ws


class MalformedLabels(ValueError):
    """Raised in strict mode when a label row is neither a header nor valid."""


def classify_label_rows(page_labels: DataFrame) -> DataFrame:
    """Tag each non-header row: id, label (null when malformed), valid, and the raw values."""
    value = strip_ws("sponsored")
    return (
        page_labels.where(F.col("file").isNull() | (F.col("file") != "file"))
        .withColumn("valid", F.coalesce(value.isin("0", "1"), F.lit(False)))
        .withColumn("id", id_from_path("file"))
        .withColumn("label", F.when(F.col("valid"), value.cast("double")))
    )


def parse_labels(page_labels: DataFrame) -> DataFrame:
    """Valid label rows as (id, label); repeated and conflicting rows are all kept."""
    return classify_label_rows(page_labels).where("valid").select("id", "label")


def malformed_labels(page_labels: DataFrame) -> DataFrame:
    """Rows that are neither headers nor valid, with their raw values."""
    return classify_label_rows(page_labels).where(~F.col("valid")).select("file", "sponsored")


def check_strict(page_labels: DataFrame) -> None:
    bad = malformed_labels(page_labels).limit(1).count()
    if bad:
        n = malformed_labels(page_labels).count()
        raise MalformedLabels(f"{n} malformed label rows")


def dedupe_labels(labels: DataFrame, page_files: DataFrame | None = None) -> DataFrame:
    """One row per id: label (null on conflict), n_rows, conflict, and whether a stored page has it."""
    agg = labels.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
    )
    out = agg.select(
        "id",
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("label"),
        "n_rows",
        (F.col("lo") != F.col("hi")).alias("conflict"),
    )
    if page_files is None:
        return out.withColumn("in_pages", F.lit(None).cast("boolean"))
    stored = page_files.select(id_from_path("path").alias("id")).distinct().withColumn("present", F.lit(True))
    return out.join(stored, "id", "left").select(
        "id", "label", "n_rows", "conflict", F.coalesce("present", F.lit(False)).alias("in_pages")
    )


def known_labels(deduped: DataFrame) -> DataFrame:
    """Ids with a usable (non-null) label."""
    return deduped.where(F.col("label").isNotNull()).select("id", "label")


def labelled_records(records: DataFrame, deduped: DataFrame) -> DataFrame:
    """Current records joined on id to their non-null label; unlabelled records drop out."""
    return records.join(known_labels(deduped), "id", "inner")
