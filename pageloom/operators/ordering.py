"""Exact ranks and running sums without a single-partition window.

A window ordered over a whole table (or over one class of a two-class label) sends every row to one
task. Here the rows are first cut into ranges of the order key; the window runs inside each (group, range), and each
range's offset comes from the small table of range totals. The result equals the global window exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageloom.session import materialize


def in_ranges(df: DataFrame, value: str) -> DataFrame:
    """Store df in ranges of a value and add range, the number of each row's range, for use as a bucket.

    Equal values share a range, and ranges rise with the value. Adaptive execution sets their number by the table's size.
    """
    return materialize(df.repartitionByRange(value).withColumn("range", F.spark_partition_id()))


def quantile_bucket(df: DataFrame, value: str, buckets: int) -> Column:
    """Bucket of a value by approximate quantile cut points, fixed as literals in the plan.

    The cut points are computed once on the driver from a small aggregate; the bucket is then a
    pure function of the value, so recomputing a lost partition gives the same buckets.
    """
    qs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(value).cast("double"), qs, 1000).alias("q")).first()
    cuts = sorted(set(x for x in (row["q"] or []) if x is not None))
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    v = F.col(value).cast("double")
    return F.aggregate(arr, F.lit(0), lambda acc, c: acc + F.when(v > c, 1).otherwise(0))


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    bucket: Column,
    descending_buckets: bool = False,
) -> DataFrame:
    """Add rank0, the 0-based row_number within group_cols by order_cols, and group_n, the group's rows.

    bucket must be monotone in the order (non-decreasing, or non-increasing when
    descending_buckets), so that all rows of a bucket come before those of the next.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    b = b.withColumn("_local", F.row_number().over(w) - 1)
    totals = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    border = F.col("_bucket").desc() if descending_buckets else F.col("_bucket").asc()
    tw = Window.partitionBy(*group_cols).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_n").over(tw), F.lit(0))).withColumn(
        "group_n", F.sum("_n").over(Window.partitionBy(*group_cols))
    ).drop("_n")
    out = b.join(offsets, [*group_cols, "_bucket"]).withColumn("rank0", F.col("_offset") + F.col("_local"))
    return out.drop("_bucket", "_local", "_offset")


def running_sums(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    bucket: Column,
    descending: bool = True,
) -> DataFrame:
    """Add cum_<c> for each c: the sum of c over rows at or before this one in order_col order.

    Rows must be unique per (group_cols, order_col); group first when values repeat.
    """
    b = df.withColumn("_bucket", bucket)
    oc = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(oc)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for c in sum_cols:
        b = b.withColumn(f"_local_{c}", F.sum(c).over(w))
    totals = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    border = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    tw = Window.partitionBy(*group_cols).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket", *[F.coalesce(F.sum(f"_tot_{c}").over(tw), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    out = b.join(offsets, [*group_cols, "_bucket"])
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_local_{c}"))
    return out.drop("_bucket", *[f"_local_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])


def latest_rows(df: DataFrame, key: str, time: str, rest: list[str]) -> DataFrame:
    """One row per key: the one of the latest time (nulls oldest); of several at that time, the greatest by rest.

    Latest times are found on narrow columns and their rows fetched with a hash join, so large columns in rest are neither
    sorted nor aggregated, except for keys with several rows of that time.
    """
    rows = df.select(key, time, *rest)
    times = rows.groupBy(key, time).agg(F.count(F.lit(1)).alias("rows"))
    latest = times.groupBy(key).agg(F.max(F.struct(time, "rows")).alias("w")).select(
        F.col(key).alias("_key"), F.col(f"w.{time}").alias("_latest"), F.col("w.rows").alias("_rows")
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(time).eqNullSafe(F.col("_latest"))
    found = rows.join(latest.hint("shuffle_hash"), same)
    tied = found.where("_rows > 1").groupBy(key, time).agg(F.max(F.struct(*rest)).alias("w"))
    return found.where("_rows = 1").select(rows.columns).union(tied.select(key, time, "w.*"))
