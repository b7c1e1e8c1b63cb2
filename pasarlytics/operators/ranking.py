"""Exact unique ranks and quintile buckets without a single-task window.

An unpartitioned ``row_number()`` sends every row to one task. Instead the rows are
range-partitioned on the sort key (Spark samples the bounds, so a hot value does not
land in one partition), numbered inside each partition, and shifted by the counts of
the partitions before them. Only one row per partition and group is ever combined,
which is bounded by the partition count rather than the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.session import checkpoint_dir

# Largest offsets table (rows) that is broadcast to every task.
MAX_BROADCAST_OFFSETS = 2_000_000


def unique_rank(df: DataFrame, order_by: list[Column], rank_col: str = "rank",
                group_by: list[str] | None = None, count_col: str | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n in ``order_by`` order (within ``group_by`` groups, if given).

    ``order_by`` must make rows unique (add an id column as the last key) for the
    rank to be deterministic. ``count_col``, if given, receives n of the row's group.
    The numbered rows are checkpointed to the shared checkpoint folder so that the
    partition numbering is fixed even if an executor is lost and work is redone.
    """
    group_by = group_by or []
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_by] + list(order_by)
    numbered = (df.repartitionByRange(parts, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    offsets = numbered.groupBy("_pid", *group_by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if count_col:
        offsets = offsets.withColumn(count_col, F.sum("_cnt").over(Window.partitionBy(*group_by)))
    join_keys = ["_pid", *group_by]
    # Without groups the offsets table has at most one row per partition. With groups
    # it has at most partitions + groups - 1 rows; broadcast it only below a size
    # limit, else let the planner pick a shuffled join.
    if not group_by or offsets.count() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    ranked = numbered.join(offsets, join_keys, "inner").withColumn(
        rank_col, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
    return ranked.drop("_pid", "_mid", "_cnt", "_first", "_before")


def quintile_bucket(rank: Column, n: Column) -> Column:
    """Score 1..5 of a unique rank among n: max(1, ceil(5(rank-1)/(n-1))), 1 when n = 1.

    Equal to cutting ranks 1..n into five equal-width intervals (not ``ntile``),
    computed in integer arithmetic.
    """
    num = F.lit(5) * (rank - 1)
    den = n - 1
    ceil_div = F.floor((num + den - 1) / den)
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")
