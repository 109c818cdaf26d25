"""Distributed ranking: per-group top-k and global positions.

``top_k`` keeps the first k rows per group. It ranks inside (group, salt) buckets first
and only then across the at most ``k * buckets`` survivors of each group, so a group
that holds a large share of all rows is still ranked by many tasks.

``global_position`` numbers all rows 1..n in a total order without moving them into one
partition: rows are range-partitioned on the order, numbered inside each partition, and
shifted by the row count of all earlier partitions (a table with one row per partition,
so its broadcast size is bounded by the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.session import checkpoint_dir


def top_k(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int, buckets: int = 16,
          rank_name: str = "position") -> DataFrame:
    """First ``k`` rows of each group in ``order_cols`` order, numbered 1..k.

    ``order_cols`` must be a total order within a group for the result to be unique.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    pre = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        pre.drop("_salt", "_r")
        .withColumn(rank_name, F.row_number().over(final).cast("int"))
        .filter(F.col(rank_name) <= k)
    )


def global_position(df: DataFrame, order_cols: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1..n following ``order_cols`` (which must be a total order)."""
    # Range bounds come from a random sample, so two runs of this shuffle would place rows
    # differently. The rows are stored with their partition number, and both readers use that.
    checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_r")).cast("int"))
        .drop("_pid", "_off", "_r")
    )
