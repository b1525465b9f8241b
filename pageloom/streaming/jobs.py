"""Structured Streaming jobs: incremental page ingest, stream scoring and live training scalars.

Each stream records its progress in a checkpoint folder, so a stopped query resumes at the first
unfinished batch. Sinks are ``foreachBatch`` appends to tables that are read as set unions and maxima,
so a batch replayed after a crash changes nothing, and no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.operators import labels as L
from pageloom.operators import models as ML
from pageloom.session import exists, is_folder, new_output_dir
from pageloom.sources.record_store import RecordStore
from pageloom.sources.tables import PAGE_FILES, TRAIN_SCALARS, read_table

SCORE_FIELDS = [T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.DoubleType())]

LATEST_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("wall_time", T.TimestampNTZType()),
])


def _file_stream(spark: SparkSession, source: str | None, data_dir: str, table: str, schema: T.StructType,
                 max_files: int | None) -> DataFrame:
    """Parquet files arriving in a folder: `source` when given, else the table in data_dir, be it one file or a folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source is None:
        source = f"{data_dir.rstrip('/')}/{table}.parquet"
        if not is_folder(spark, source):
            reader = reader.option("pathGlobFilter", f"{table}.parquet")
            source = data_dir
    return reader.parquet(source)


def _run(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    q = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def incremental_page_ingest(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    table_dir: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream page files (a folder of Parquet files, or the page_files table) into the records table.

    Call again with the same table_dir and checkpoint to resume after a stop.
    """
    root = table_dir or new_output_dir(spark, "page_records_stream")
    store = RecordStore(spark, root)
    ckpt = checkpoint or f"{root}/_checkpoint"

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    _run(_file_stream(spark, source, data_dir, "page_files", PAGE_FILES, max_files), sink, ckpt)
    return store.read()


def stream_score_pages(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    source: str | None = None,
    table_dir: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Ingest page files as a stream, score each record as it comes, and return one current score per unlabelled page.

    Labels are looked up at the end, so a page that gains or loses its label between restarts is treated right.
    """
    from pageloom.plans.models import sponsored_text_model

    path = model_dir
    if path is not None and not exists(spark, path):
        raise FileNotFoundError(f"no model in {path}")
    if path is None:
        path = new_output_dir(spark, "sponsored_text_model")
        sponsored_text_model(spark, data_dir, model_dir=path)
    model = PipelineModel.load(path)
    root = table_dir or new_output_dir(spark, "page_scores_stream")
    store = RecordStore(spark, root, SCORE_FIELDS)

    def add_scores(records: DataFrame) -> DataFrame:
        scored = ML.score(model, ML.with_counts(records))
        return scored.withColumn("probability", F.col("p1")).withColumn("prediction", F.col("pred_label"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, add_scores)

    _run(_file_stream(spark, source, data_dir, "page_files", PAGE_FILES, max_files), sink, checkpoint or f"{root}/_checkpoint")
    known = L.known_labels(L.dedupe_labels(L.parse_labels(read_table(spark, data_dir, "page_labels")))).select("id")
    return store.current().select("id", "probability", "prediction").join(known, "id", "left_anti")


def latest_scalars_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    table_dir: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per (run, tag), the largest step with the value and wall_time of that step's latest write.

    A streaming aggregation keeps one max-struct per (run, tag) in the state store (no watermark,
    so no row is dropped for lateness); each trigger appends the keys it updated, and reading takes each key's maximum.
    """
    root = (table_dir or new_output_dir(spark, "latest_scalars")).rstrip("/")
    stream = _file_stream(spark, source, data_dir, "train_scalars", TRAIN_SCALARS, max_files)
    newest = F.max(F.struct("step", "wall_time", "value")).alias("w")

    def sink(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select("run", "tag", "w.step", "w.value", "w.wall_time")
        updated.hint("rebalance").write.mode("append").parquet(f"{root}/latest")

    _run(stream.groupBy("run", "tag").agg(newest), sink, checkpoint or f"{root}/_checkpoint", output_mode="update")
    if not exists(spark, f"{root}/latest"):
        return spark.createDataFrame([], LATEST_SCHEMA)
    updates = spark.read.schema(LATEST_SCHEMA).parquet(f"{root}/latest")
    return updates.groupBy("run", "tag").agg(newest).select("run", "tag", "w.step", "w.value", "w.wall_time")
