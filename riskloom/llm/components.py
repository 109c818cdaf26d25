"""Connected components of a distributed list of links, and storage between the steps of a long job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


RELEASING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """A checkpoint of ``rows``. The shuffle files behind it go at once, not when the driver next
    collects garbage, so a job of many steps needs the disk of its largest one."""
    conf = rows.sparkSession.conf
    before = conf.get(RELEASING)
    conf.set(RELEASING, "true")
    try:
        return rows.select("*").checkpoint()  # a plan keeps the setting with which it was made
    finally:
        conf.set(RELEASING, before)


def connected(links: DataFrame) -> DataFrame:
    """The least member (``component``) of each linked ``node``; links have columns ``a`` and ``b``.

    Every round ties the neighbours of each node to the least of them, first the larger ones
    and then the smaller ones, until each component is a star around its least member. No step
    gathers a component, and all state is checkpointed.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        after = stored(smaller.select("l.a", "l.b").filter("a != b").distinct())
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = after
