"""Jobs over training-log scalars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.operators import scalars as SC
from pageloom.sources.tables import read_table


def _deduped(spark, data_dir) -> DataFrame:
    return SC.dedupe_scalars(read_table(spark, data_dir, "train_scalars"))


def restart_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (run, tag, step): the last write's value and time, and how many writes there were."""
    return _deduped(spark, data_dir)


def training_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and tag: step range, final, lowest and highest values, and NaN steps."""
    return SC.curve_summary(_deduped(spark, data_dir))


def best_step_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the step with the highest accuracy (earliest on ties) and its cross-entropy."""
    return SC.best_steps(_deduped(spark, data_dir))


def diverged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and tag with NaN or infinite values: first bad step, last good step before it, bad steps."""
    return SC.diverged(_deduped(spark, data_dir))


# Reference SQL (DuckDB) for the training-log jobs.
RESTART_REPLAY_DEDUP_SQL = """
WITH w AS (SELECT run, tag, step, wall_time, any_value(value) AS value FROM train_scalars GROUP BY ALL)
SELECT run, tag, step, arg_max(value, wall_time) AS value, max(wall_time) AS wall_time, count(*) AS writes
FROM w GROUP BY run, tag, step
"""

TRAINING_CURVE_SUMMARY_SQL = f"""
WITH d AS ({RESTART_REPLAY_DEDUP_SQL})
SELECT run, tag, count(*) AS n_steps, min(step) AS first_step, max(step) AS last_step,
       arg_max(value, step) AS last_value,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       count(*) FILTER (WHERE isnan(value)) AS nan_steps
FROM d GROUP BY run, tag
"""

BEST_STEP_PER_RUN_SQL = f"""
WITH d AS ({RESTART_REPLAY_DEDUP_SQL}),
a AS (SELECT run, step, value, row_number() OVER (PARTITION BY run ORDER BY value DESC, step ASC) AS rk
      FROM d WHERE tag = 'accuracy' AND NOT isnan(value))
SELECT a.run, a.step AS best_step, a.value AS accuracy, x.value AS xent
FROM a LEFT JOIN d x ON x.run = a.run AND x.step = a.step AND x.tag = 'xent'
WHERE a.rk = 1
"""

DIVERGED_RUNS_SQL = f"""
WITH d AS ({RESTART_REPLAY_DEDUP_SQL}),
f AS (SELECT run, tag, min(step) AS first_bad_step, count(*) AS bad_steps
      FROM d WHERE isnan(value) OR isinf(value) GROUP BY run, tag)
SELECT f.run, f.tag, f.first_bad_step,
       (SELECT max(step) FROM d WHERE d.run = f.run AND d.tag = f.tag AND d.step < f.first_bad_step
          AND NOT isnan(d.value) AND NOT isinf(d.value)) AS last_good_step,
       f.bad_steps
FROM f
"""
