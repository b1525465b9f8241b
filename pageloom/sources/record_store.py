"""A stored table of page records: merging appends what a batch brings, reading picks the current records.

The table is a folder of Parquet files with two kinds of rows:

* one per fetch of a batch (id, path, fetched_at, hash of the html), which give ``versions``;
* for each id's latest fetch within the batch also its html and parsed record, marked by a ``row`` key. A fetch that
  loses within its batch can't be current later, so it is never parsed.

Nothing is rewritten: a merge costs as much as its batch, however large the table is. Reading is a set union plus a
maximum, so a batch merged twice changes nothing; that lets a stream replay its last batch after a crash.
``copy_current`` writes a table without outdated records, to replace one that has gathered many.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.operators import records as R
from pageloom.session import exists, materialize

STR_ARRAY = T.ArrayType(T.StringType())

FETCH = [
    T.StructField("id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("hkey", T.StringType()),
]
RECORD = [
    T.StructField("row", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("title", STR_ARRAY),
    T.StructField("links", STR_ARRAY),
    T.StructField("images", STR_ARRAY),
]
FETCH_COLUMNS = [f.name for f in FETCH]
OUTPUT = ["id", "path", "fetched_at", "url", *R.RECORD_COLUMNS]


class RecordStore:
    def __init__(self, spark: SparkSession, root: str, added: Sequence[T.StructField] = ()):
        """added: further columns that merges store with each record."""
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = T.StructType([*FETCH, *RECORD, *added])

    def merge(self, page_files: DataFrame, add: Callable[[DataFrame], DataFrame] = lambda records: records) -> None:
        """Upsert a batch of page_files rows; add computes the added columns from the parsed records."""
        files = R.with_ids(page_files).withColumn("hkey", R.html_key())
        parsed = R.parse_records(R.latest_fetch(files), ["id", "path", "fetched_at", "url", "html"])
        records = add(parsed.withColumn("hkey", R.html_key()).withColumn("row", F.uuid()))
        self._append(files.select(FETCH_COLUMNS).distinct(), records)

    def read(self) -> DataFrame:
        """Current records with versions, the number of distinct fetches of the id."""
        fetches = self._rows().select(FETCH_COLUMNS).distinct()
        return self.current().select(*OUTPUT).join(fetches.groupBy("id").agg(F.count(F.lit(1)).alias("versions")), "id")

    def current(self) -> DataFrame:
        """The row of each id's latest fetch, with all stored columns; ties as in ``latest_fetch``.

        Winners are picked on narrow columns; html is read only if fetches of one time differ in it.
        """
        records = self._rows().where("row IS NOT NULL")
        fetches = records.groupBy("id", "fetched_at").agg(
            F.max(F.struct("path", "url", "row")).alias("last"), (F.min("hkey") != F.max("hkey")).alias("tied")
        )
        newest = materialize(fetches.groupBy("id").agg(F.max(F.struct("fetched_at", "last", "tied")).alias("w")).select("id", "w.*"))
        tied, won = newest.where("tied"), newest.where("NOT tied OR tied IS NULL").select("last.row")
        if tied.take(1):
            times = tied.select(F.col("id").alias("_id"), F.col("fetched_at").alias("_time"))
            same = (F.col("id") == F.col("_id")) & F.col("fetched_at").eqNullSafe(F.col("_time"))
            greatest = records.join(times, same, "left_semi").groupBy("id").agg(F.max(F.struct("html", "path", "url", "row")).alias("w"))
            won = won.union(greatest.select("w.row"))
        return records.join(won, "row", "left_semi").select(self.schema.names)

    def copy_current(self, root: str) -> RecordStore:
        """Write this table without outdated records into a new folder; the old one can go once nobody reads it."""
        copy = RecordStore(self.spark, root, self.schema.fields[len(FETCH) + len(RECORD) :])
        copy._append(self._rows().select(FETCH_COLUMNS).distinct(), self.current())
        return copy

    def _rows(self) -> DataFrame:
        if not exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.root)

    def _append(self, fetches: DataFrame, records: DataFrame) -> None:
        rows = fetches.unionByName(records.select(self.schema.names), allowMissingColumns=True)
        rows.write.mode("append").parquet(self.root)
