"""Jobs over the links of current page records: URL parts, third-party links and host lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.operators import links as LK
from pageloom.plans import common as C
from pageloom.sources.tables import read_table


def _parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.link_parts(C.current_records(spark, data_dir))


def link_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheme, host, effective host, port and escaped path of every kept link of current records."""
    return _parts(spark, data_dir)


def third_party_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page with a url: links with a host and how many lie outside the page host's reach."""
    return LK.third_party_links(C.current_records(spark, data_dir))


def filter_domains(spark: SparkSession, data_dir: str, policy: str = "default") -> DataFrame:
    """Blocked, allowed and kept flags of every linked host under one policy's rules."""
    hosts = _parts(spark, data_dir).select("host")
    return LK.filter_domains(hosts, read_table(spark, data_dir, "domain_rules"), policy)


def third_party_share_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third-party link counts and shares of sponsored versus organic pages."""
    tp = third_party_links(spark, data_dir)
    labs = C.deduped_labels(spark, data_dir).where(F.col("label").isNotNull()).select("id", "label")
    j = tp.join(labs, "id")
    agg = j.groupBy("label").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("links").cast("long").alias("links"),
        F.sum("third_party").cast("long").alias("third_party"),
        F.avg("third_party").alias("avg_third_party"),
        F.count_if(F.col("third_party") > 0).alias("pages_with_third_party"),
    )
    return agg.select(
        "label", "pages", "links", "third_party", "avg_third_party",
        F.when(F.col("links") > 0, F.col("third_party") / F.col("links")).alias("share"),
        "pages_with_third_party",
    )


def approx_link_host_count(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per site host, an estimate of distinct link hosts from a HyperLogLog++ sketch per group.

    Sketches are built map-side and merged, so a site that owns a large share of all links never
    sends its links to one task. rsd 0.01 keeps the error well inside 5%.
    """
    j = LK.link_hosts_by_site(C.current_records(spark, data_dir))
    return j.groupBy("host").agg(F.approx_count_distinct("link_host", rsd).cast("long").alias("distinct_link_hosts"))
