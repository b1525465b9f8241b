"""Declared schemas of the raw tables and readers that apply them.

Every table is read with its schema stated, so a scan never infers types and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

PAGE_LABELS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sponsored", T.StringType()),
])

PAGE_SCORES = T.StructType([
    T.StructField("run_name", T.StringType()),
    T.StructField("file_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

PORTAL_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

DIGIT_IMAGES = T.StructType([
    T.StructField("digit_id", T.LongType()),
    T.StructField("pixels", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
    T.StructField("subset", T.StringType()),
])

NET_WEIGHTS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.FloatType()),
])

TRAIN_SCALARS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("wall_time", T.TimestampNTZType()),
])

DOMAIN_RULES = T.StructType([
    T.StructField("policy", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("rule", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

PAGE_LANGUAGES = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("language", T.StringType()),
])

SCHEMAS = {
    "page_languages": PAGE_LANGUAGES,
    "page_files": PAGE_FILES,
    "page_labels": PAGE_LABELS,
    "page_scores": PAGE_SCORES,
    "portal_pages": PORTAL_PAGES,
    "digit_images": DIGIT_IMAGES,
    "net_weights": NET_WEIGHTS,
    "conv_weights": NET_WEIGHTS,
    "train_scalars": TRAIN_SCALARS,
    "domain_rules": DOMAIN_RULES,
    "events": EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table under data_dir with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
