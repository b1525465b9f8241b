"""Binary classification metrics over any table of (y label, s score, p prediction) rows.

All metrics come from aggregates. Curve metrics (PR area, average precision, ROC area) need running
sums in descending score order; those are computed per distinct score with bucketed windows (see
``ordering``), and each curve point's predecessor is derived from its own counts, so no lag window
over the whole table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageloom.operators.ordering import in_ranges, running_sums

DEFAULT_RUN = "forest_h20_t10_d4"


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def scored_rows(page_scores: DataFrame, deduped_labels: DataFrame, run: str | None = DEFAULT_RUN) -> DataFrame:
    """Distinct stored scores of a run (all runs when run is None) joined to known labels.

    Columns: run_name, id, y, s, p.
    """
    scores = page_scores.where(F.col("score").isNotNull())
    if run is not None:
        scores = scores.where(F.col("run_name") == F.lit(run))
    scores = scores.distinct()
    labels = deduped_labels.where(F.col("label").isNotNull()).select("id", F.col("label").alias("y"))
    return scores.join(labels, scores["file_id"] == labels["id"]).select(
        "run_name", "id", "y", F.col("score").alias("s"), F.col("prediction").alias("p")
    )


def confusion_counts(rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    group = group or []
    y, p = F.col("y"), F.col("p")
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if(y == 1).alias("positives"),
        F.count_if(p == y).alias("right"),
    )


def decision_metrics(counts: DataFrame, beta: float = 1.0) -> DataFrame:
    """Adds accuracy, hamming_loss, precision, recall, f1, f_beta and jaccard to confusion counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    prec, rec = ratio(tp, tp + fp), ratio(tp, tp + fn)
    b2 = float(beta) ** 2
    return (
        counts.withColumn("accuracy", ratio(F.col("right"), F.col("n")))
        .withColumn("hamming_loss", F.lit(1.0) - F.col("accuracy"))
        .withColumn("precision", prec)
        .withColumn("recall", rec)
        .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
        .withColumn(
            "f_beta",
            ratio((1 + b2) * F.col("precision") * F.col("recall"), F.lit(b2) * F.col("precision") + F.col("recall")),
        )
        .withColumn("jaccard", ratio(tp, tp + fp + fn))
    )


def threshold_curve(rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One row per distinct score per group: cumulative tp/fp at s >= threshold, and the curve ratios.

    Also carries dtp/dfp (rows at exactly this threshold) and P/N (group totals). The per-score
    table (one row per distinct score, far smaller than the scored rows) is stored in ranges of the score, so the
    scored rows are computed once, and as many tasks as the table needs sum it up.
    """
    group = list(group or [])
    counts = rows.groupBy(*group, "s").agg(F.count_if(F.col("y") == 1).alias("dtp"), F.count_if(F.col("y") != 1).alias("dfp"))
    per_score = in_ranges(counts, "s")
    cum = running_sums(per_score, group, "s", ["dtp", "dfp"], F.col("range"), descending=True).drop("range")
    cum = cum.withColumnRenamed("cum_dtp", "tp").withColumnRenamed("cum_dfp", "fp")
    if group:
        totals = per_score.groupBy(*group).agg(F.sum("dtp").alias("P"), F.sum("dfp").alias("N"))
        cum = cum.join(totals, group)
    else:
        # one pair of numbers for the whole table: collected and used as literals
        t = per_score.agg(F.sum("dtp").alias("P"), F.sum("dfp").alias("N")).first()
        cum = cum.withColumn("P", F.lit(int(t["P"] or 0)).cast("long")).withColumn("N", F.lit(int(t["N"] or 0)).cast("long"))
    return (
        cum.withColumnRenamed("s", "threshold")
        .withColumn("precision", ratio(F.col("tp"), F.col("tp") + F.col("fp")))
        .withColumn("recall", ratio(F.col("tp"), F.col("P")))
        .withColumn("fpr", ratio(F.col("fp"), F.col("N")))
    )


def curve_areas(curve: DataFrame, group: list[str] | None = None) -> DataFrame:
    """area_under_pr (trapezoid, starting at recall 0 with the first precision), average_precision
    (step sum) and area_under_roc (trapezoid over (fpr, recall) from (0, 0))."""
    group = group or []
    tp, fp, dtp, dfp = F.col("tp"), F.col("fp"), F.col("dtp"), F.col("dfp")
    prev_tp, prev_fp = tp - dtp, fp - dfp
    prec = F.try_divide(tp.cast("double"), tp + fp)
    prev_prec = F.when(prev_tp + prev_fp > 0, F.try_divide(prev_tp.cast("double"), prev_tp + prev_fp)).otherwise(prec)
    d_recall = F.try_divide(dtp.cast("double"), F.col("P"))
    pr_piece = d_recall * (prec + prev_prec) / 2
    ap_piece = d_recall * prec
    roc_piece = F.try_divide(dfp.cast("double"), F.col("N")) * F.try_divide((tp + prev_tp).cast("double"), 2 * F.col("P"))
    agg = curve.groupBy(*group).agg(
        F.sum(pr_piece).alias("_pr"),
        F.sum(ap_piece).alias("_ap"),
        F.sum(roc_piece).alias("_roc"),
        F.max("P").alias("_P"),
        F.max("N").alias("_N"),
    )
    return agg.select(
        *group,
        F.when(F.col("_P") > 0, F.col("_pr")).alias("area_under_pr"),
        F.when(F.col("_P") > 0, F.col("_ap")).alias("average_precision"),
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_roc")).alias("area_under_roc"),
    )


def log_loss(rows: DataFrame, group: list[str] | None = None, eps: float = 1e-15) -> DataFrame:
    group = group or []
    q = F.least(F.greatest(F.col("s"), F.lit(eps)), F.lit(1 - eps))
    term = -(F.col("y") * F.log(q) + (1 - F.col("y")) * F.log(1 - q))
    return rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("log_loss"))


def mean_squared_error(rows: DataFrame, y: str = "y", s: str = "s") -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col(s) - F.col(y), 2)).alias("mse"))
