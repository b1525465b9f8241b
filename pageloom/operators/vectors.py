"""Dense vectors: digit image checks, the fixed network's forward pass, metrics and exports.

The network weights form a fixed small table (64 x 784 + 10 x 64 values). Their size is checked
before they are shipped to executors as a broadcast variable; images then flow through a NumPy
matrix product in Arrow batches. Per-row array maths (scaling, one-hot, softmax) are Catalyst
higher-order functions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.session import ship_package

N_PIXELS = 784
N_CLASSES = 10
SUBSETS = ("train", "validation", "test")
MAX_WEIGHT_VALUES = 5_000_000  # refuse to broadcast a network larger than this many numbers


def validate_digits(images: DataFrame) -> DataFrame:
    """One row per distinct image row with its copy count and fault flags."""
    groups = images.groupBy("digit_id", "pixels", "label", "subset").agg(F.count(F.lit(1)).alias("copies"))
    px = F.col("pixels")
    bad_value = F.exists(px, lambda x: x.isNull() | F.isnan(x) | (x < 0) | (x > 1))
    flags = (
        groups.withColumn("n_pixels", F.size(px).cast("int"))
        .withColumn("wrong_length", F.col("n_pixels") != N_PIXELS)
        .withColumn("out_of_range", F.coalesce(bad_value, F.lit(False)))
        .withColumn("blank", F.size(F.array_distinct(px)) <= 1)
        .withColumn("no_label", F.col("label").isNull() | ~F.col("label").between(0, 9))
        .withColumn("bad_subset", ~F.coalesce(F.col("subset").isin(*SUBSETS), F.lit(False)))
        .withColumn("duplicate", F.col("copies") > 1)
    )
    ok = ~(F.col("wrong_length") | F.col("out_of_range") | F.col("blank") | F.col("no_label") | F.col("bad_subset"))
    return flags.withColumn("ok", ok)


def valid_digits(images: DataFrame) -> DataFrame:
    """Rows with exactly 784 pixels and a label in 0..9; rows equal in every column count once."""
    return images.where((F.size("pixels") == N_PIXELS) & F.col("label").between(0, 9)).distinct()


def load_network(spark: SparkSession, weights: DataFrame) -> dict:
    """Collect the fixed network after checking its size: {'fc1': (W, b), 'logits': (V, c)}."""
    n_values = weights.agg(F.sum(F.size("weights"))).first()[0] or 0
    if n_values > MAX_WEIGHT_VALUES:
        raise ValueError(f"network has {n_values} weights; too large to broadcast")
    rows = weights.select("layer", "unit", "weights", "bias").dropDuplicates(["layer", "unit"]).collect()
    net = {}
    for layer in ("fc1", "logits"):
        lr = sorted((r for r in rows if r["layer"] == layer), key=lambda r: r["unit"])
        w = np.array([r["weights"] for r in lr], dtype=np.float64)
        b = np.array([r["bias"] for r in lr], dtype=np.float64)
        net[layer] = (w, b)
    return net


def forward(net: dict, x: np.ndarray, layer: str) -> np.ndarray:
    w1, b1 = net["fc1"]
    h = np.maximum(0.0, x @ w1.T + b1)
    if layer == "fc1":
        return h
    v, c = net["logits"]
    return h @ v.T + c


def forward_pass(spark: SparkSession, digits: DataFrame, weights: DataFrame, layer: str = "logits") -> DataFrame:
    """Adds values: the chosen layer's outputs (fc1: 64 values, logits: 10) for each image."""
    if layer not in ("fc1", "logits"):
        raise ValueError("layer must be fc1 or logits")
    ship_package(spark)
    net_b = spark.sparkContext.broadcast(load_network(spark, weights))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(pixels: pd.Series) -> pd.Series:
        if len(pixels) == 0:
            return pd.Series([], dtype=object)
        x = np.stack([np.asarray(p, dtype=np.float64) for p in pixels])
        out = forward(net_b.value, x, layer)
        return pd.Series(list(out))

    return digits.withColumn("values", run("pixels"))


def softmax_columns(logits: str = "values", label: str = "label") -> dict:
    """Cross-entropy (log-sum-exp after subtracting the max) and arg-max class (lowest on ties)."""
    z = F.col(logits)
    m = F.array_max(z)
    lse = F.log(F.aggregate(z, F.lit(0.0), lambda acc, v: acc + F.exp(v - m))) + m
    xent = lse - F.element_at(z, F.col(label) + 1)
    pred = (F.array_position(z, m) - 1).cast("int")
    return {"xent": xent, "pred": pred}


def softmax_metrics(logits: DataFrame) -> DataFrame:
    c = softmax_columns()
    scored = logits.select(c["xent"].alias("xent"), (c["pred"] == F.col("label")).alias("right"))
    n = F.count(F.lit(1))
    return scored.agg(
        n.alias("n"),
        F.avg("xent").alias("mean_xent"),
        F.avg(F.col("right").cast("double")).alias("accuracy"),
    )


def multiclass_metrics(predictions: DataFrame) -> DataFrame:
    """Per class and support-weighted precision, recall and F1 from (label, pred) rows."""
    pairs = predictions.groupBy("label", "pred").agg(F.count(F.lit(1)).alias("n"))
    # the (label, pred) table has at most classes^2 rows
    support = pairs.groupBy(F.col("label").alias("class")).agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("pred").alias("class")).agg(F.sum("n").alias("predicted"))
    right = pairs.where(F.col("label") == F.col("pred")).select(F.col("label").alias("class"), F.col("n").alias("right"))
    per = support.join(predicted, "class", "full").join(right, "class", "left")
    sup = F.coalesce("support", F.lit(0)).cast("long")
    r = F.coalesce("right", F.lit(0))
    prec = F.when(F.col("predicted") > 0, r / F.col("predicted"))
    rec = F.when(sup > 0, r / sup)
    per = per.select(F.col("class").cast("int"), sup.alias("support"), prec.alias("precision"), rec.alias("recall"))
    per = per.withColumn(
        "f1",
        F.when(
            (F.coalesce("precision", F.lit(0.0)) + F.coalesce("recall", F.lit(0.0))) > 0,
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
        ).otherwise(F.lit(0.0)),
    )
    total = per.agg(
        F.lit(None).cast("int").alias("class"),
        F.coalesce(F.sum("support"), F.lit(0)).cast("long").alias("support"),
        F.try_divide(F.sum(F.col("support") * F.coalesce("precision", F.lit(0.0))), F.sum("support")).alias("precision"),
        F.try_divide(F.sum(F.col("support") * F.coalesce("recall", F.lit(0.0))), F.sum("support")).alias("recall"),
        F.try_divide(F.sum(F.col("support") * F.coalesce("f1", F.lit(0.0))), F.sum("support")).alias("f1"),
    )
    return per.unionByName(total)


def one_hot(digits: DataFrame) -> DataFrame:
    oh = F.transform(F.sequence(F.lit(0), F.lit(N_CLASSES - 1)), lambda i: F.when(i == F.col("label"), 1.0).otherwise(0.0))
    return digits.select("digit_id", "label", oh.alias("one_hot"))


def scale_rows(digits: DataFrame, invert: bool = True, to_bytes: bool = False) -> DataFrame:
    """Min-max scale each image by its own range; a constant image scales to zeros."""
    px = F.col("pixels")
    ends = F.struct(F.array_min(px).cast("double").alias("lo"), F.array_max(px).cast("double").alias("hi"))

    def one(x, lo, hi):
        s = F.when(hi > lo, (x.cast("double") - lo) / (hi - lo)).otherwise(F.lit(0.0))
        if invert:
            s = F.lit(1.0) - s
        if to_bytes:
            s = F.floor(s * 255).cast("double")
        return s

    # as an array's only element, the range is computed once an image instead of once a pixel
    scaled = F.transform(F.array(ends), lambda r: F.transform(px, lambda x: one(x, r["lo"], r["hi"])))
    return digits.select("digit_id", scaled[0].alias("values"))


def categorical_slots(digits: DataFrame, max_categories: int = 2) -> DataFrame:
    """Per pixel position: distinct values, whether categorical, and the sorted categories if so."""
    cells = digits.select(F.posexplode("pixels").alias("slot", "v")).select(
        F.col("slot").cast("int"), F.col("v").cast("double")
    )
    distinct = cells.distinct()
    counts = distinct.groupBy("slot").agg(F.count(F.lit(1)).alias("n_distinct"))
    small = counts.where(F.col("n_distinct") <= max_categories)
    # only slots already known to hold <= max_categories values collect their values
    cats = distinct.join(small.select("slot"), "slot", "left_semi").groupBy("slot").agg(
        F.sort_array(F.collect_list("v")).alias("categories")
    )
    out = counts.join(cats, "slot", "left")
    return out.select(
        "slot", "n_distinct", (F.col("n_distinct") <= max_categories).alias("categorical"), "categories"
    )


def value_histogram(weights: DataFrame, lo: float = -1.0, hi: float = 1.0, buckets: int = 20) -> DataFrame:
    if hi <= lo or buckets < 1:
        raise ValueError("need lo < hi and at least one bucket")
    vals = weights.select("layer", F.lit("weights").alias("tag"), F.explode("weights").alias("v")).unionByName(
        weights.select("layer", F.lit("biases").alias("tag"), F.col("bias").alias("v"))
    )
    v = F.col("v").cast("double")
    b = (
        F.when(v < lo, F.lit(0))
        .when(v >= hi, F.lit(buckets + 1))
        .otherwise(F.least(F.floor((v - lo) / (hi - lo) * buckets) + 1, F.lit(buckets)))
    )
    return vals.groupBy("layer", "tag", b.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
