"""Reports on labelled pages: label shares by storage slice and month, advertising hosts, and model errors by site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.operators import labels as L
from pageloom.operators import links as LK
from pageloom.operators import records as R
from pageloom.operators.metrics import DEFAULT_RUN, ratio
from pageloom.plans import common as C
from pageloom.plans import scores as S
from pageloom.plans.labels import DEDUPED_LABELS_SQL
from pageloom.session import materialize
from pageloom.sources.tables import read_table


def _known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with an undisputed label, whether stored or not."""
    return L.known_labels(L.dedupe_labels(C.parsed_labels(spark, data_dir)))


def sponsored_share_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, labelled pages and sponsored share of each extraction slice: a bucket and the first character of ids."""
    stored = R.with_ids(C.page_files(spark, data_dir)).select("bucket", "id").distinct()
    pages = stored.join(_known_labels(spark, data_dir), "id", "left")
    counts = pages.groupBy("bucket", F.substring("id", 1, 1).alias("section")).agg(
        F.count(F.lit(1)).alias("pages"), F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("sponsored")
    )
    return counts.withColumn("sponsored_share", ratio(F.col("sponsored"), F.col("labelled")))


def label_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pages and their sponsored share per calendar month of the latest fetch (null: never dated)."""
    fetched = R.with_ids(C.page_files(spark, data_dir)).groupBy("id").agg(F.max("fetched_at").alias("fetched_at"))
    months = fetched.join(_known_labels(spark, data_dir), "id").groupBy(
        F.trunc(F.col("fetched_at").cast("date"), "month").alias("month")
    )
    counts = months.agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1).alias("sponsored"))
    return counts.withColumn("sponsored_share", ratio(F.col("sponsored"), F.col("labelled")))


def ad_host_candidates(spark: SparkSession, data_dir: str, policy: str = "default") -> DataFrame:
    """Third-party hosts with the sponsored share of the labelled pages that link to them.

    lift compares that share with the one among all labelled pages; blocked tells whether the policy's rules
    already cover the host.
    """
    known = _known_labels(spark, data_dir)
    addressed = C.current_urls(spark, data_dir).where(F.col("url").isNotNull())
    average = addressed.join(known, "id").agg(F.avg(F.col("label"))).first()[0]
    records = C.current_records(spark, data_dir).join(known, "id")
    linked = LK.linked_hosts(records, ["id", "label"]).groupBy("id", "label", F.col("link_host").alias("host"))
    outside = linked.agg(F.max("third_party").alias("third_party")).where("third_party")
    hosts = materialize(outside.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("label") == 1).alias("sponsored")
    ))
    blocked = LK.filter_domains(hosts.select("host"), read_table(spark, data_dir, "domain_rules"), policy)
    share = ratio(F.col("sponsored"), F.col("pages"))
    return hosts.join(blocked, "host").select(
        "host", "pages", "sponsored", share.alias("sponsored_share"),
        ratio(share, F.lit(average).cast("double")).alias("lift"), "blocked",
    )


def model_errors_by_site(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Wrongly flagged and missed sponsored pages of a scoring run per site host (null: page without address)."""
    rows = S.scored(spark, data_dir, run).where(F.col("p").isNotNull())
    urls = C.current_urls(spark, data_dir)
    sites = rows.join(urls, "id", "left").select("y", "p", LK.page_host("url").alias("host")).groupBy("host")
    errors = sites.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("y") == 1).alias("positives"),
        F.count_if((F.col("p") == 1) & (F.col("y") == 0)).alias("false_positives"),
        F.count_if((F.col("p") == 0) & (F.col("y") == 1)).alias("false_negatives"),
    )
    return errors.withColumn("error_rate", ratio(F.col("false_positives") + F.col("false_negatives"), F.col("n")))


# Reference SQL (DuckDB) for the label shares.
SPONSORED_SHARE_BY_BUCKET_SQL = f"""
WITH d AS ({DEDUPED_LABELS_SQL}),
s AS (SELECT DISTINCT CASE WHEN contains(path, '/') THEN string_split(path, '/')[-2] ELSE '' END AS bucket,
             split_part(string_split(path, '/')[-1], '_', 1) AS id FROM page_files)
SELECT s.bucket, s.id[1:1] AS section, count(*) AS pages, count(d.label) AS labelled,
       count(*) FILTER (WHERE d.label = 1) AS sponsored,
       count(*) FILTER (WHERE d.label = 1) / nullif(count(d.label), 0) AS sponsored_share
FROM s LEFT JOIN d USING (id) GROUP BY 1, 2
"""

LABEL_DRIFT_BY_MONTH_SQL = f"""
WITH d AS ({DEDUPED_LABELS_SQL}),
f AS (SELECT split_part(string_split(path, '/')[-1], '_', 1) AS id, max(fetched_at) AS fetched_at FROM page_files GROUP BY 1)
SELECT CAST(date_trunc('month', f.fetched_at) AS DATE) AS month, count(*) AS labelled,
       count(*) FILTER (WHERE d.label = 1) AS sponsored, count(*) FILTER (WHERE d.label = 1) / count(*) AS sponsored_share
FROM f JOIN d USING (id) WHERE d.label IS NOT NULL GROUP BY 1
"""
