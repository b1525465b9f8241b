"""Jobs that evaluate stored scoring runs against the deduplicated page labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.operators import metrics as M
from pageloom.plans import common as C
from pageloom.plans.labels import DEDUPED_LABELS_SQL as C_DEDUPED
from pageloom.session import materialize
from pageloom.sources.tables import read_table

DEFAULT_RUN = M.DEFAULT_RUN


def scored(spark: SparkSession, data_dir: str, run: str | None = DEFAULT_RUN) -> DataFrame:
    """Distinct stored scores of a run (all runs when run is None) joined to known page labels."""
    return M.scored_rows(read_table(spark, data_dir, "page_scores"), C.deduped_labels(spark, data_dir), run)


def accuracy(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Share of a run's stored predictions equal to the label, with Hamming loss."""
    return M.decision_metrics(M.confusion_counts(scored(spark, data_dir, run))).select("n", "accuracy", "hamming_loss")


def confusion_matrix(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """True and false positives and negatives of a run's stored predictions."""
    return M.confusion_counts(scored(spark, data_dir, run)).select("tp", "fp", "fn", "tn")


def precision_recall_f(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, beta: float = 1.0) -> DataFrame:
    """Precision, recall, F1 and F-beta of the positive class for a run."""
    m = M.decision_metrics(M.confusion_counts(scored(spark, data_dir, run)), beta)
    return m.select("precision", "recall", "f1", "f_beta")


def jaccard(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Jaccard score of the positive class for a run."""
    return M.decision_metrics(M.confusion_counts(scored(spark, data_dir, run))).select("jaccard")


def threshold_curve(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Precision, recall and false-positive rate at every distinct score of a run."""
    c = M.threshold_curve(scored(spark, data_dir, run))
    return c.select("threshold", "tp", "fp", "precision", "recall", "fpr")


def _areas(spark, data_dir, run) -> DataFrame:
    return M.curve_areas(M.threshold_curve(scored(spark, data_dir, run)))


def area_under_pr(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Trapezoid area under a run's precision-recall curve."""
    return _areas(spark, data_dir, run).select("area_under_pr")


def average_precision(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Average precision of a run: precision summed over recall steps."""
    return _areas(spark, data_dir, run).select("average_precision")


def area_under_roc(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Area under a run's ROC curve, ties counted as half."""
    return _areas(spark, data_dir, run).select("area_under_roc")


def log_loss(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Mean binary cross-entropy of a run's stored probabilities."""
    return M.log_loss(scored(spark, data_dir, run)).select("n", "log_loss")


def mean_squared_error(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Mean squared difference between a run's stored probabilities and the labels."""
    return M.mean_squared_error(scored(spark, data_dir, run))


def model_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs side by side; runs without scored rows appear with n = 0 and null metrics."""
    rows = materialize(scored(spark, data_dir, None))
    runs = read_table(spark, data_dir, "page_scores").select("run_name").distinct()
    g = ["run_name"]
    dec = M.decision_metrics(M.confusion_counts(rows, g)).select("run_name", "n", "positives", "accuracy", "precision", "recall")
    areas = M.curve_areas(M.threshold_curve(rows, g), g)
    ll = M.log_loss(rows, g).select("run_name", "log_loss")
    out = runs.join(dec, g, "left").join(areas, g, "left").join(ll, g, "left")
    return out.select(
        "run_name",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        "accuracy", "precision", "recall", "area_under_pr", "average_precision", "area_under_roc", "log_loss",
    )


# Reference SQL (DuckDB) for the stored-score metrics of the default run.
SCORED_ROWS_SQL = f"""
WITH dedup AS ({C_DEDUPED}),
runs AS (SELECT DISTINCT * FROM page_scores WHERE score IS NOT NULL)
SELECT runs.run_name, dedup.label AS y, runs.score AS s, runs.prediction AS p
FROM runs JOIN dedup ON runs.file_id = dedup.id
WHERE dedup.label IS NOT NULL
"""

CONFUSION_SQL = f"""
WITH r AS ({SCORED_ROWS_SQL})
SELECT count(*) FILTER (WHERE p = 1 AND y = 1) AS tp,
       count(*) FILTER (WHERE p = 1 AND y = 0) AS fp,
       count(*) FILTER (WHERE p = 0 AND y = 1) AS fn,
       count(*) FILTER (WHERE p = 0 AND y = 0) AS tn
FROM r WHERE run_name = '{DEFAULT_RUN}'
"""

ACCURACY_SQL = f"""
WITH r AS ({SCORED_ROWS_SQL})
SELECT count(*) AS n, avg(CASE WHEN p = y THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN p = y THEN 1.0 ELSE 0.0 END) AS hamming_loss
FROM r WHERE run_name = '{DEFAULT_RUN}'
"""

PRECISION_RECALL_SQL = f"""
WITH c AS ({CONFUSION_SQL}),
pr AS (SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f_beta
FROM pr
"""

JACCARD_SQL = f"""
WITH c AS ({CONFUSION_SQL})
SELECT CASE WHEN tp + fp + fn > 0 THEN tp / (tp + fp + fn) END AS jaccard FROM c
"""

THRESHOLD_CURVE_SQL = f"""
WITH r AS ({SCORED_ROWS_SQL}),
d AS (SELECT s AS threshold, sum(y) AS dtp, sum(1 - y) AS dfp FROM r WHERE run_name = '{DEFAULT_RUN}' GROUP BY s),
t AS (SELECT sum(y) AS P, sum(1 - y) AS N FROM r WHERE run_name = '{DEFAULT_RUN}'),
c AS (SELECT threshold, sum(dtp) OVER (ORDER BY threshold DESC) AS tp, sum(dfp) OVER (ORDER BY threshold DESC) AS fp FROM d)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall,
       CASE WHEN N > 0 THEN fp / N END AS fpr
FROM c, t
"""

CURVE_AREAS_SQL = f"""
WITH k AS ({THRESHOLD_CURVE_SQL}),
l AS (SELECT *, lag(recall) OVER (ORDER BY threshold DESC) AS r0, lag(precision) OVER (ORDER BY threshold DESC) AS p0,
             lag(fpr) OVER (ORDER BY threshold DESC) AS f0 FROM k)
SELECT sum((recall - coalesce(r0, 0)) * (precision + coalesce(p0, precision)) / 2) AS area_under_pr,
       sum((recall - coalesce(r0, 0)) * precision) AS average_precision,
       sum((fpr - coalesce(f0, 0)) * (recall + coalesce(r0, 0)) / 2) AS area_under_roc
FROM l
"""

AREA_UNDER_PR_SQL = f"SELECT area_under_pr FROM ({CURVE_AREAS_SQL})"
AVERAGE_PRECISION_SQL = f"SELECT average_precision FROM ({CURVE_AREAS_SQL})"
AREA_UNDER_ROC_SQL = f"SELECT area_under_roc FROM ({CURVE_AREAS_SQL})"

LOG_LOSS_SQL = f"""
WITH r AS ({SCORED_ROWS_SQL}), q AS (SELECT y, least(greatest(s, 1e-15), 1 - 1e-15) AS q FROM r WHERE run_name = '{DEFAULT_RUN}')
SELECT count(*) AS n, avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss FROM q
"""

MEAN_SQUARED_ERROR_SQL = f"""
WITH r AS ({SCORED_ROWS_SQL})
SELECT count(*) AS n, avg((s - y) * (s - y)) AS mse FROM r WHERE run_name = '{DEFAULT_RUN}'
"""

MODEL_RUN_COMPARISON_SQL = f"""
WITH r AS ({SCORED_ROWS_SQL}),
d AS (SELECT run_name, s AS t, sum(y) AS dtp, sum(1 - y) AS dfp FROM r GROUP BY run_name, s),
tot AS (SELECT run_name, sum(y) AS P, sum(1 - y) AS N FROM r GROUP BY run_name),
c AS (SELECT run_name, t, sum(dtp) OVER (PARTITION BY run_name ORDER BY t DESC) AS tp,
             sum(dfp) OVER (PARTITION BY run_name ORDER BY t DESC) AS fp FROM d),
k AS (SELECT c.run_name, t, tp / (tp + fp) AS prec, CASE WHEN P > 0 THEN tp / P END AS rec,
             CASE WHEN N > 0 THEN fp / N END AS fpr FROM c JOIN tot USING (run_name)),
l AS (SELECT *, lag(rec) OVER w AS r0, lag(prec) OVER w AS p0, lag(fpr) OVER w AS f0 FROM k
      WINDOW w AS (PARTITION BY run_name ORDER BY t DESC)),
areas AS (SELECT run_name,
                 sum((rec - coalesce(r0, 0)) * (prec + coalesce(p0, prec)) / 2) AS area_under_pr,
                 sum((rec - coalesce(r0, 0)) * prec) AS average_precision,
                 sum((fpr - coalesce(f0, 0)) * (rec + coalesce(r0, 0)) / 2) AS area_under_roc
          FROM l GROUP BY run_name),
dec AS (SELECT run_name, count(*) AS n, count(*) FILTER (WHERE y = 1) AS positives,
               avg(CASE WHEN p = y THEN 1.0 ELSE 0.0 END) AS accuracy,
               count(*) FILTER (WHERE p = 1 AND y = 1) AS tp, count(*) FILTER (WHERE p = 1 AND y = 0) AS fp,
               count(*) FILTER (WHERE p = 0 AND y = 1) AS fn,
               avg(-(y * ln(least(greatest(s, 1e-15), 1 - 1e-15))
                     + (1 - y) * ln(1 - least(greatest(s, 1e-15), 1 - 1e-15)))) AS log_loss
        FROM r GROUP BY run_name),
runs AS (SELECT DISTINCT run_name FROM page_scores)
SELECT runs.run_name, coalesce(dec.n, 0) AS n, coalesce(dec.positives, 0) AS positives, dec.accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tot.P > 0 THEN areas.area_under_pr END AS area_under_pr,
       CASE WHEN tot.P > 0 THEN areas.average_precision END AS average_precision,
       CASE WHEN tot.P > 0 AND tot.N > 0 THEN areas.area_under_roc END AS area_under_roc,
       dec.log_loss
FROM runs LEFT JOIN dec USING (run_name) LEFT JOIN areas USING (run_name) LEFT JOIN tot USING (run_name)
"""
