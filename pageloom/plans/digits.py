"""Jobs over digit images and the fixed dense network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.operators import convolution
from pageloom.operators import ordering as O
from pageloom.operators import vectors as V
from pageloom.session import materialize, new_output_dir
from pageloom.sources.tables import read_table


def _images(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def _weights(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "net_weights")


def digit_input_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fault flags per distinct image row (size, values, blank, label, subset, repeats).

    Rows that fail go, with all their columns, to a quarantine table.
    """
    checked = materialize(V.validate_digits(_images(spark, data_dir)))
    out = out_dir or new_output_dir(spark, "digit_quarantine")
    checked.where(~F.col("ok")).write.mode("errorifexists").parquet(out)
    return checked.select(
        "digit_id", "n_pixels", "copies", "wrong_length", "out_of_range", "blank", "no_label", "bad_subset",
        "duplicate", "ok",
    )


def digit_forward_pass(spark: SparkSession, data_dir: str, layer: str = "logits") -> DataFrame:
    """Outputs of the fixed network's chosen layer (fc1: 64 values, logits: 10) for every valid image."""
    valid = V.valid_digits(_images(spark, data_dir))
    return V.forward_pass(spark, valid, _weights(spark, data_dir), layer).select("digit_id", "label", "subset", "values")


def digit_conv_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding (7 x 7 x 64 values) and class logits of every valid image by the fixed convolutional network."""
    valid = V.valid_digits(_images(spark, data_dir))
    return convolution.conv_inference(valid, read_table(spark, data_dir, "conv_weights"))


def _logits(spark, data_dir, subset) -> DataFrame:
    valid = V.valid_digits(_images(spark, data_dir)).where(F.col("subset") == subset)
    return V.forward_pass(spark, valid, _weights(spark, data_dir), "logits")


def softmax_metrics(spark: SparkSession, data_dir: str, subset: str = "test") -> DataFrame:
    """Mean softmax cross-entropy and arg-max accuracy of the fixed network on one subset."""
    return V.softmax_metrics(_logits(spark, data_dir, subset))


def multiclass_metrics(spark: SparkSession, data_dir: str, subset: str = "test") -> DataFrame:
    """Per-class and support-weighted precision, recall and F1 of the fixed network on one subset."""
    logits = _logits(spark, data_dir, subset)
    preds = logits.select("label", V.softmax_columns()["pred"].alias("pred"))
    return V.multiclass_metrics(preds)


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-wide indicator vector of each valid image's class."""
    return V.one_hot(V.valid_digits(_images(spark, data_dir)))


def scale_rows(spark: SparkSession, data_dir: str, invert: bool = True, to_bytes: bool = False) -> DataFrame:
    """Each valid image min-max scaled by its own range, optionally inverted and cut to byte values."""
    return V.scale_rows(V.valid_digits(_images(spark, data_dir)), invert, to_bytes)


def categorical_slots(spark: SparkSession, data_dir: str, max_categories: int = 2) -> DataFrame:
    """Per pixel position: distinct values and, when there are few enough, the sorted category list."""
    return V.categorical_slots(V.valid_digits(_images(spark, data_dir)), max_categories)


def value_histogram(spark: SparkSession, data_dir: str, lo: float = -1.0, hi: float = 1.0, buckets: int = 20) -> DataFrame:
    """Histogram of the network's weights and biases per layer over caller-given bounds."""
    return V.value_histogram(_weights(spark, data_dir), lo, hi, buckets)


def digit_embedding_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hidden-layer vectors of test digits, named by position in digit_id order, written as TSV.

    Positions come from a global rank over ranges of the id (no single-partition window). The vector file has no
    header; the metadata file has 'Name<TAB>Class'; both are written in digit_id order, so their part
    files list rows in the same order.
    """
    valid = V.valid_digits(_images(spark, data_dir)).where(F.col("subset") == "test")
    emb = O.in_ranges(V.forward_pass(spark, valid, _weights(spark, data_dir), "fc1"), "digit_id")
    ranked = O.rank_within(emb, [], [F.col("digit_id")], F.col("range")).drop("group_n")
    named = materialize(ranked.select(
        "rank0",
        F.format_string("%06d", F.col("rank0")).alias("name"),
        F.col("label").alias("class"),
        "digit_id",
        F.col("values").alias("embedding"),
    ))
    out = out_dir or new_output_dir(spark, "digit_embeddings")
    vectors = named.select("rank0", F.array_join(F.col("embedding").cast("array<string>"), "\t").alias("value"))
    vectors.orderBy("rank0").select("value").write.text(f"{out}/vectors")
    # one header line ahead of all rows (a negative place sorts first), not one per part file
    header = spark.range(1).select(F.lit(-1).cast("long").alias("rank0"), F.lit("Name\tClass").alias("value"))
    meta = named.select(F.col("rank0").cast("long").alias("rank0"), F.concat_ws("\t", "name", F.col("class").cast("string")).alias("value"))
    header.unionByName(meta).orderBy("rank0").select("value").write.text(f"{out}/metadata")
    return named.drop("rank0")


# Reference SQL (DuckDB) for the digit checks and the weight histogram.
DIGIT_INPUT_VALIDATION_SQL = """
WITH g AS (SELECT digit_id, pixels, label, subset, count(*) AS copies FROM digit_images GROUP BY ALL)
SELECT digit_id, CAST(len(pixels) AS INTEGER) AS n_pixels, copies,
       len(pixels) <> 784 AS wrong_length,
       coalesce(len(list_filter(pixels, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1)) > 0, false) AS out_of_range,
       len(list_distinct(pixels)) <= 1 AS blank,
       label IS NULL OR label NOT BETWEEN 0 AND 9 AS no_label,
       coalesce(subset NOT IN ('train', 'validation', 'test'), true) AS bad_subset,
       copies > 1 AS duplicate,
       NOT (len(pixels) <> 784
            OR coalesce(len(list_filter(pixels, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1)) > 0, false)
            OR len(list_distinct(pixels)) <= 1
            OR label IS NULL OR label NOT BETWEEN 0 AND 9
            OR coalesce(subset NOT IN ('train', 'validation', 'test'), true)) AS ok
FROM g
"""

VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT layer, 'weights' AS tag, CAST(unnest(weights) AS DOUBLE) AS v FROM net_weights
           UNION ALL SELECT layer, 'biases' AS tag, CAST(bias AS DOUBLE) AS v FROM net_weights)
SELECT layer, tag,
       CAST(CASE WHEN v < -1 THEN 0 WHEN v >= 1 THEN 21 ELSE least(floor((v + 1) / 2 * 20) + 1, 20) END AS INTEGER) AS bucket,
       count(*) AS n
FROM v GROUP BY ALL
"""

VALID_DIGITS_SQL = "SELECT DISTINCT * FROM digit_images WHERE len(pixels) = 784 AND label BETWEEN 0 AND 9"

ONE_HOT_LABELS_SQL = f"""
SELECT digit_id, label, list_transform(range(10), lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END) AS one_hot
FROM ({VALID_DIGITS_SQL})
"""

SCALE_ROWS_SQL = f"""
SELECT digit_id,
       list_transform(pixels, lambda x: 1.0 - CASE WHEN list_max(pixels) > list_min(pixels)
           THEN (CAST(x AS DOUBLE) - list_min(pixels)) / (CAST(list_max(pixels) AS DOUBLE) - list_min(pixels))
           ELSE 0.0 END) AS values
FROM ({VALID_DIGITS_SQL})
"""

CATEGORICAL_SLOTS_SQL = f"""
WITH cells AS (SELECT DISTINCT CAST(generate_subscripts(pixels, 1) - 1 AS INTEGER) AS slot,
                               CAST(unnest(pixels) AS DOUBLE) AS v
               FROM ({VALID_DIGITS_SQL}))
SELECT slot, count(*) AS n_distinct, count(*) <= 2 AS categorical,
       CASE WHEN count(*) <= 2 THEN list_sort(list(v)) END AS categories
FROM cells GROUP BY slot
"""

# the fixed network evaluated with joins and sums, independent of the NumPy forward pass
LOGITS_SQL = f"""
WITH v AS ({VALID_DIGITS_SQL}),
x AS (SELECT digit_id, generate_subscripts(pixels, 1) AS j, CAST(unnest(pixels) AS DOUBLE) AS xj FROM v),
w AS (SELECT unit, generate_subscripts(weights, 1) AS j, CAST(unnest(weights) AS DOUBLE) AS wj
      FROM net_weights WHERE layer = 'fc1'),
b AS (SELECT unit, CAST(bias AS DOUBLE) AS bias FROM net_weights WHERE layer = 'fc1'),
h AS (SELECT x.digit_id, w.unit, greatest(0.0, sum(x.xj * w.wj) + any_value(b.bias)) AS h
      FROM x JOIN w USING (j) JOIN b USING (unit) GROUP BY x.digit_id, w.unit),
lw AS (SELECT unit AS c, generate_subscripts(weights, 1) - 1 AS u, CAST(unnest(weights) AS DOUBLE) AS vw
       FROM net_weights WHERE layer = 'logits'),
lb AS (SELECT unit AS c, CAST(bias AS DOUBLE) AS bias FROM net_weights WHERE layer = 'logits'),
z AS (SELECT h.digit_id, lw.c, sum(h.h * lw.vw) + any_value(lb.bias) AS z
      FROM h JOIN lw ON h.unit = lw.u JOIN lb ON lb.c = lw.c GROUP BY h.digit_id, lw.c)
SELECT v.digit_id, v.label, v.subset, list(z.z ORDER BY z.c) AS values
FROM z JOIN v USING (digit_id) GROUP BY v.digit_id, v.label, v.subset
"""

SOFTMAX_METRICS_SQL = f"""
WITH l AS ({LOGITS_SQL}),
t AS (SELECT label, values, list_max(values) AS m FROM l WHERE subset = 'test'),
s AS (SELECT ln(list_sum(list_transform(values, lambda z: exp(z - m)))) + m - values[label + 1] AS xent,
             list_position(values, m) - 1 = label AS is_right FROM t)
SELECT count(*) AS n, avg(xent) AS mean_xent, avg(CASE WHEN is_right THEN 1.0 ELSE 0.0 END) AS accuracy FROM s
"""

MULTICLASS_METRICS_SQL = f"""
WITH l AS ({LOGITS_SQL}),
p AS (SELECT label, list_position(values, list_max(values)) - 1 AS pred FROM l WHERE subset = 'test'),
cls AS (SELECT label AS c FROM p UNION SELECT pred FROM p),
per AS (
  SELECT c AS class,
         (SELECT count(*) FROM p WHERE label = c) AS support,
         (SELECT count(*) FROM p WHERE pred = c) AS predicted,
         (SELECT count(*) FROM p WHERE pred = c AND label = c) AS right_n
  FROM cls),
m AS (SELECT class, support,
             CASE WHEN predicted > 0 THEN right_n / predicted END AS precision,
             CASE WHEN support > 0 THEN right_n / support END AS recall FROM per)
SELECT CAST(class AS INTEGER) AS class, support, precision, recall,
       CASE WHEN coalesce(precision, 0) + coalesce(recall, 0) > 0
            THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM m
UNION ALL
SELECT NULL, sum(support),
       sum(support * coalesce(precision, 0)) / sum(support),
       sum(support * coalesce(recall, 0)) / sum(support),
       sum(support * CASE WHEN coalesce(precision, 0) + coalesce(recall, 0) > 0
                          THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END) / sum(support)
FROM m
"""
