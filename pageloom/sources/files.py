"""File sinks and sources: JSON lines, CSV, Avro and libsvm text, each with a round-trip reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text of small files that one task reads.
SPLIT_BYTES = 64 << 20
# Spark's built-in Avro file format, addressed by class name (no short name is registered here)
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_html_files(spark: SparkSession, folder: str, buckets=None, prefixes=None) -> DataFrame:
    """path and html of every file '<bucket>/<prefix>*_raw_html.txt' in folder, each read whole.

    Read as whole text files, since the DataFrame text source leaves out empty ones. No match gives no rows.
    """
    one_of = lambda names: "*" if names is None else "{" + ",".join(map(str, names)) + "}"
    starts = "" if prefixes is None else one_of(prefixes)
    pattern = f"{folder.rstrip('/')}/{one_of(buckets)}/{starts}*_raw_html.txt"
    sc, hadoop_path = spark.sparkContext, spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(folder)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(root):
        raise FileNotFoundError(folder)
    schema = "path string, html string"
    chosen = all(names is None or len(names) for names in (buckets, prefixes))
    if not chosen or not len(fs.globStatus(hadoop_path(pattern))):
        return spark.createDataFrame([], schema)
    splits = fs.getContentSummary(root).getLength() // SPLIT_BYTES + sc.defaultParallelism
    return spark.createDataFrame(sc.wholeTextFiles(pattern, splits), schema)


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Header, fixed column order, null as an empty field, RFC 4180 quoting (doubled quotes),
    values written exactly (no whitespace trimming)."""
    (
        df.select(*columns)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Header row, quoted multi-line values with doubled quotes; types inferred unless given."""
    r = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        return r.schema(schema).csv(path)
    return r.option("inferSchema", True).csv(path)


def write_avro(df: DataFrame, path: str, avro_schema: str | None = None) -> None:
    w = df.write.mode("errorifexists").format(AVRO_FORMAT)
    if avro_schema:
        w = w.option("avroSchema", avro_schema)
    w.save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def libsvm_lines(df: DataFrame, label: str = "label", values: str = "features") -> DataFrame:
    """'label i:v ...' with the non-zero values in ascending index order, indices counted from 1."""
    arr = F.col(values)
    nz = F.filter(F.sequence(F.lit(0), F.size(arr) - 1), lambda i: F.element_at(arr, i + 1) != 0)
    pairs = F.transform(nz, lambda i: F.concat((i + 1).cast("string"), F.lit(":"), F.element_at(arr, i + 1).cast("string")))
    line = F.concat_ws(" ", F.col(label).cast("string"), F.array_join(pairs, " "))
    # an all-zero row is just its label
    return df.select(F.rtrim(line).alias("value"))


def write_libsvm(df: DataFrame, path: str, label: str = "label", values: str = "features") -> None:
    libsvm_lines(df, label, values).write.mode("errorifexists").text(path)


def read_libsvm(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Rows of label, 0-based ascending indices and values of the non-zero features."""
    from pyspark.ml.functions import vector_to_array

    raw = spark.read.format("libsvm").option("numFeatures", width).load(path)
    arr = vector_to_array("features")
    idx = F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.element_at(arr, i + 1) != 0)
    return raw.select(
        "label",
        idx.cast("array<int>").alias("indices"),
        F.transform(idx, lambda i: F.element_at(arr, i + 1)).alias("values"),
    )
