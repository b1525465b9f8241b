"""Training-log scalars: resolve rewritten steps, summarise curves, find best and diverged steps.

Rows arrive out of order and restarted runs rewrite steps; the last write (latest wall_time) of each
(run, tag, step) wins. One long run may hold a large share of all rows, so every summary is a
grouped aggregate with map-side partial aggregation rather than a window over a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["run", "tag", "step"]


def dedupe_scalars(scalars: DataFrame) -> DataFrame:
    """One row per (run, tag, step): value and wall_time of the latest write, and writes seen."""
    writes = scalars.groupBy(*KEY, "wall_time").agg(F.first("value").alias("value"))
    return writes.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("writes"),
        F.max(F.struct("wall_time", "value")).alias("_w"),
    ).select(*KEY, "_w.value", "_w.wall_time", "writes")


def curve_summary(deduped: DataFrame) -> DataFrame:
    v = F.col("value")
    finite_or_inf = F.when(~F.isnan(v), v)
    return deduped.groupBy("run", "tag").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.max_by("value", "step").alias("last_value"),
        F.min(finite_or_inf).alias("min_value"),
        F.max(finite_or_inf).alias("max_value"),
        F.count_if(F.isnan(v)).alias("nan_steps"),
    )


def best_steps(deduped: DataFrame) -> DataFrame:
    acc = deduped.where((F.col("tag") == "accuracy") & ~F.isnan("value"))
    # highest accuracy, ties to the earliest step
    best = acc.groupBy("run").agg(F.max(F.struct(F.col("value"), (-F.col("step")).alias("neg"))).alias("b"))
    best = best.select("run", (-F.col("b.neg")).alias("best_step"), F.col("b.value").alias("accuracy"))
    xent = deduped.where(F.col("tag") == "xent").select("run", F.col("step").alias("best_step"), F.col("value").alias("xent"))
    return best.join(xent, ["run", "best_step"], "left").select("run", "best_step", "accuracy", "xent")


def diverged(deduped: DataFrame) -> DataFrame:
    v = F.col("value")
    bad = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    flagged = deduped.withColumn("bad", bad)
    firsts = flagged.where("bad").groupBy("run", "tag").agg(
        F.min("step").alias("first_bad_step"), F.count(F.lit(1)).alias("bad_steps")
    )
    good = flagged.where(~F.col("bad")).select("run", "tag", "step")
    last_good = good.join(firsts, ["run", "tag"]).where(F.col("step") < F.col("first_bad_step")).groupBy(
        "run", "tag"
    ).agg(F.max("step").alias("last_good_step"))
    return firsts.join(last_good, ["run", "tag"], "left").select(
        "run", "tag", "first_bad_step", "last_good_step", "bad_steps"
    )


def latest_per_tag(deduped: DataFrame) -> DataFrame:
    """Per (run, tag): the largest step with its value and wall_time."""
    w = F.max(F.struct("step", "wall_time", "value")).alias("w")
    return deduped.groupBy("run", "tag").agg(w).select("run", "tag", "w.step", "w.value", "w.wall_time")
