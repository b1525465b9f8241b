"""Tables stored in parts by a key: joins and groupings on that key then read each part where it lies.

A part is a number from 0 to parts - 1 that depends on the key's value alone, so rows of different tables with
equal keys, of equal type, lie in parts of the same number. Spark joins such tables without a shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def part_of(key: str, parts: int) -> Column:
    """Number of the part that holds a key; a null key has one too."""
    return F.pmod(F.hash(key), F.lit(parts))


def write_bucketed(df: DataFrame, folder: str, key: str, parts: int) -> DataFrame:
    """Write df into a new folder in parts by key and return the frame that reads it back.

    Every task writes the rows that it has; with df.repartition(parts, key) each part becomes one file.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    df.write.format("parquet").option("path", folder).bucketBy(parts, key).saveAsTable(name)
    return _taken(df.sparkSession, name)


def read_bucketed(spark: SparkSession, folder: str, schema: T.StructType, key: str, parts: int) -> DataFrame:
    """Read a folder that write_bucketed wrote, with the same schema, key and number of parts."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    place = folder.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {parts} BUCKETS LOCATION '{place}'")
    return _taken(spark, name)


def _taken(spark: SparkSession, name: str) -> DataFrame:
    """The table's frame, without its entry in the session's catalog; the files stay."""
    df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return df
