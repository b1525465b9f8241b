"""Jobs over label rows and the labelled corpus: parsing, de-duplication, joins, class shares, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.functions.text import words
from pageloom.operators import features as FT
from pageloom.operators import labels as L
from pageloom.operators import records as R
from pageloom.operators import sampling as S
from pageloom.plans import common as C
from pageloom.session import materialize, new_output_dir
from pageloom.sources import files as IO
from pageloom.sources.tables import read_table

LABEL_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("label", T.DoubleType())])


def load_sponsored_labels(spark: SparkSession, data_dir: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Valid label rows as (id, label), written as JSON lines; malformed rows go to a quarantine folder."""
    raw = read_table(spark, data_dir, "page_labels")
    if strict:
        L.check_strict(raw)
    out = out_dir or new_output_dir(spark, "labels")
    IO.write_json_lines(L.parse_labels(raw), f"{out}/labels")
    L.malformed_labels(raw).write.mode("errorifexists").json(f"{out}/quarantine")
    return IO.read_json_lines(spark, f"{out}/labels", LABEL_SCHEMA)


def dedupe_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per page id, flagging conflicting rows and ids without a stored page."""
    return C.deduped_labels(spark, data_dir)


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extracted record joined to every valid label row of its id (repeats multiply)."""
    recs = R.extract_records(C.page_files(spark, data_dir))
    labs = C.parsed_labels(spark, data_dir)
    return recs.join(labs, "id", "inner").select("id", "text", "title", "links", "images", "label")


def label_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """label -> index by frequency (ties by the label's text form), as the model's indexer assigns."""
    counts = _labelled_ids(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # one row per distinct label, so this window is tiny
    w = Window.orderBy(F.col("n").desc(), F.col("label").cast("string").asc())
    return counts.select("label", "n", (F.row_number().over(w) - 1).cast("double").alias("index"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled current records per class with their percentage, plus a total row (label null)."""
    counts = _labelled_ids(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("n")).select(F.lit(None).cast("double").alias("label"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    grand = total.first()["n"]
    per = counts.select("label", "n", (F.lit(100.0) * F.col("n") / F.lit(max(grand, 1))).alias("pct"))
    return per.unionByName(total.withColumn("pct", F.lit(100.0)))


def top_terms_by_label(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent terms of sponsored and of organic pages, with the records holding each."""
    return FT.top_terms_by_label(C.labelled_records(spark, data_dir), k)


def _labelled_ids(spark, data_dir) -> DataFrame:
    """Labelled current records; every stored file id has one, so labels and file names are enough."""
    return L.known_labels(C.deduped_labels(spark, data_dir).where("in_pages"))


def stratified_sample(spark: SparkSession, data_dir: str, fractions: dict | None = None, seed: int = 36) -> DataFrame:
    """Labelled records kept independently with their label's probability (keyed draw)."""
    return S.stratified_sample(_labelled_ids(spark, data_dir), {0: 1.0, 1: 1.0} if fractions is None else fractions, seed)


def train_test_split(spark: SparkSession, data_dir: str, weights=(0.7, 0.3), seed: int = 36) -> DataFrame:
    """Labelled records assigned to weighted random parts (keyed draw), e.g. 70/30."""
    return S.assign_split(_labelled_ids(spark, data_dir), list(weights), seed)


def kfold(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 36) -> DataFrame:
    """Labelled records assigned to k uniform random folds (keyed draw)."""
    return S.assign_fold(_labelled_ids(spark, data_dir), k, seed)


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 36) -> DataFrame:
    """Labelled records assigned to k folds whose sizes per label differ by at most one."""
    return S.stratified_folds(_labelled_ids(spark, data_dir), k, seed)


def stratified_sample_exact(spark: SparkSession, data_dir: str, fractions: dict | None = None, seed: int = 36) -> DataFrame:
    """Exactly ceil(fraction x count) random labelled records per label."""
    return S.stratified_sample_exact(_labelled_ids(spark, data_dir), {0: 0.5, 1: 1.0} if fractions is None else fractions, seed)


def bootstrap_sample(spark: SparkSession, data_dir: str, fractions: dict | None = None, seed: int = 36) -> DataFrame:
    """Labelled records resampled with Poisson counts per label (rows drawn zero times left out)."""
    return S.bootstrap_sample(_labelled_ids(spark, data_dir), {0: 1.0, 1: 2.0} if fractions is None else fractions, seed)


def approx_text_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """p50/p90/p99 of words per labelled page, per label and overall, from mergeable quantile sketches.

    percentile_approx keeps a bounded sketch per group and merges them after a map-side partial
    aggregation, so no group is ever collected into one task.
    """
    lens = materialize(C.labelled_records(spark, data_dir).select("label", F.size(words("text")).cast("long").alias("len")))
    qs = [0.5, 0.9, 0.99]

    def pct(df, keys):
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("len", qs, accuracy).alias("q")
        )

    per = pct(lens, ["label"])
    allrows = pct(lens, []).select(F.lit(None).cast("double").alias("label"), "n", "q")
    both = per.unionByName(allrows)
    return both.select(
        "label", "n",
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


# Reference SQL (DuckDB, tables as views under their names) for testing the label jobs.
VALID_LABELS_SQL = """
SELECT split_part(string_split(file, '/')[-1], '_', 1) AS id,
       CAST(regexp_replace(sponsored, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS label
FROM page_labels
WHERE file IS DISTINCT FROM 'file'
  AND regexp_replace(sponsored, '^\\s+|\\s+$', '', 'g') IN ('0', '1')
"""

DEDUPED_LABELS_SQL = f"""
WITH ok AS ({VALID_LABELS_SQL}),
stored AS (SELECT DISTINCT split_part(string_split(path, '/')[-1], '_', 1) AS id FROM page_files)
SELECT ok.id,
       CASE WHEN min(label) = max(label) THEN min(label) END AS label,
       count(*) AS n_rows,
       min(label) <> max(label) AS conflict,
       bool_or(stored.id IS NOT NULL) AS in_pages
FROM ok LEFT JOIN stored ON ok.id = stored.id
GROUP BY ok.id
"""

# Labelled records need only ids and labels: every stored file id has a current record.
LABELLED_IDS_SQL = f"""
WITH d AS ({DEDUPED_LABELS_SQL}),
ids AS (SELECT DISTINCT split_part(string_split(path, '/')[-1], '_', 1) AS id FROM page_files)
SELECT d.id, d.label FROM d JOIN ids USING (id) WHERE d.label IS NOT NULL
"""


def _draw_sql(purpose: str, seed: int = 36) -> str:
    """The keyed uniform draw of the sampling jobs, in DuckDB."""
    return f"(('0x' || substr(md5('{purpose}:{seed}:' || id), 1, 8))::UBIGINT / 4294967296.0)"


STRATIFIED_SAMPLE_SQL = f"""
SELECT id, label FROM ({LABELLED_IDS_SQL})
WHERE {_draw_sql('sample')} < CASE label WHEN 0 THEN 1.0 WHEN 1 THEN 1.0 ELSE 0.0 END
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT id, label, CAST(CASE WHEN {_draw_sql('split')} < 0.7 THEN 0 ELSE 1 END AS INTEGER) AS split
FROM ({LABELLED_IDS_SQL})
"""

KFOLD_SQL = f"""
SELECT id, label, CAST(least(floor({_draw_sql('fold')} * 3), 2) AS INTEGER) AS fold FROM ({LABELLED_IDS_SQL})
"""

STRATIFIED_KFOLD_SQL = f"""
SELECT id, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY {_draw_sql('stratified-fold')}, id) - 1) % 3 AS INTEGER) AS fold
FROM ({LABELLED_IDS_SQL})
"""

STRATIFIED_SAMPLE_EXACT_SQL = f"""
WITH r AS (SELECT id, label,
                  row_number() OVER (PARTITION BY label ORDER BY {_draw_sql('exact')}, id) - 1 AS rk,
                  count(*) OVER (PARTITION BY label) AS n
           FROM ({LABELLED_IDS_SQL}))
SELECT id, label FROM r
WHERE rk < ceil(CASE label WHEN 0 THEN 0.5 WHEN 1 THEN 1.0 ELSE 0.0 END * n - 1e-9)
"""

LABEL_INDEX_MAP_SQL = f"""
WITH c AS (SELECT label, count(*) AS n FROM ({LABELLED_IDS_SQL}) GROUP BY label)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS index FROM c
"""

CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT label, count(*) AS n FROM ({LABELLED_IDS_SQL}) GROUP BY label)
SELECT label, n, 100.0 * n / (SELECT sum(n) FROM c) AS pct FROM c
UNION ALL SELECT NULL, (SELECT coalesce(sum(n), 0) FROM c), 100.0
"""
