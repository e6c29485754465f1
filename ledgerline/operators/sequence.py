"""Ordered computations that stay parallel when one group holds a large share of rows.

A window partitioned only by (topic, partition) or by one commit triple sends
the whole group to one task. At log scale a single hot partition can hold
terabytes, so the helpers here split each group into fixed-width buckets of
its ordering column and work in two levels:

1. inside each bucket, an ordinary window (many small tasks);
2. across buckets, the same computation over one summary row per bucket
   (a table far smaller than the data), joined back by bucket.

Both levels are exact; the result equals the single-window form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def previous_value(
    df: DataFrame,
    part_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row by ``order_col`` within ``part_cols``.

    ``order_col`` must be unique within each group (like an offset or a commit
    sequence), so "previous" is well defined.
    """
    b = "_bucket"
    data = df.withColumn(b, _bucket(order_col, width))
    in_bucket = Window.partitionBy(*part_cols, b).orderBy(order_col)
    data = data.withColumn("_rn", F.row_number().over(in_bucket)).withColumn(
        "_prev_in_bucket", F.lag(value_col).over(in_bucket)
    )
    last_per_bucket = data.groupBy(*part_cols, b).agg(
        F.max_by(F.col(value_col), F.col(order_col)).alias("_last")
    )
    across = Window.partitionBy(*part_cols).orderBy(b)
    carry = last_per_bucket.select(*part_cols, b, F.lag("_last").over(across).alias("_carry"))
    return (
        data.join(carry, [*part_cols, b], "left")
        .withColumn(out_col, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev_in_bucket")))
        .drop(b, "_rn", "_prev_in_bucket", "_carry")
    )


def running_max_before(
    df: DataFrame,
    part_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows with a lower ``order_col``."""
    b = "_bucket"
    data = df.withColumn(b, _bucket(order_col, width))
    in_bucket = (
        Window.partitionBy(*part_cols, b).orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    data = data.withColumn("_max_in_bucket", F.max(value_col).over(in_bucket))
    per_bucket = data.groupBy(*part_cols, b).agg(F.max(value_col).alias("_bmax"))
    across = Window.partitionBy(*part_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*part_cols, b, F.max("_bmax").over(across).alias("_carry"))
    return (
        data.join(carry, [*part_cols, b], "left")
        .withColumn(out_col, F.greatest("_max_in_bucket", "_carry"))
        .drop(b, "_max_in_bucket", "_carry")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    rank_col: str = "rank",
    spread_col: str | None = None,
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols`` (a total order), numbered 1..k.

    Each group is first cut into ``spread`` hash slices (by ``spread_col``);
    every slice keeps its own top k, and the final ranking runs over at most
    ``k * spread`` candidates per group. The global top k is always among the
    slice winners, so the result is exact while no task sorts a whole group.
    """
    slice_key = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread)) if spread_col else F.lit(0)
    local = Window.partitionBy(*group_cols, slice_key).orderBy(*order_cols)
    candidates = df.withColumn("_local_rank", F.row_number().over(local)).where(
        F.col("_local_rank") <= k
    )
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
        .where(F.col(rank_col) <= k)
        .drop("_local_rank")
    )


def running_total(
    df: DataFrame,
    part_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows with ``order_col`` at most this row's."""
    b = "_bucket"
    data = df.withColumn(b, _bucket(order_col, width))
    in_bucket = (
        Window.partitionBy(*part_cols, b).orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    data = data.withColumn("_sum_in_bucket", F.sum(value_col).over(in_bucket))
    per_bucket = data.groupBy(*part_cols, b).agg(F.sum(value_col).alias("_bsum"))
    across = Window.partitionBy(*part_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*part_cols, b, F.sum("_bsum").over(across).alias("_carry"))
    return (
        data.join(carry, [*part_cols, b], "left")
        .withColumn(out_col, F.col("_sum_in_bucket") + F.coalesce(F.col("_carry"), F.lit(0)))
        .drop(b, "_sum_in_bucket", "_carry")
    )
