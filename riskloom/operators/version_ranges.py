"""Version range join without a theta join.

Matching version ranges (``from <= v < to`` in SemVer order) against a set of concrete
versions is a range join, which Spark would plan as a nested loop inside each tool. A
hot tool with millions of ranges and thousands of versions turns that into one task
doing billions of comparisons.

Instead, the versions of each tool are numbered by dense rank of their version key
(equal keys such as ``3.6`` and ``3.6.0`` share a number). Each distinct range endpoint
is placed on that scale with a running maximum over a window that sorts endpoints and
versions together (endpoints per tool are few: they are version strings too). A range
then becomes an interval of integers, which is expanded with ``sequence`` and matched by
an equi-join on (tool, rank). The expanded rows are exactly the (range, version) pairs of
the answer, hashed on (tool, rank), so the hot tool spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.version import core_key, version_key

KEYS = {"full": version_key, "core": core_key}


def ranked_points(points: DataFrame, mode: str = "full") -> DataFrame:
    """(tool, version, key, kr): distinct points with the dense rank of their key."""
    keyed = points.select("tool", "version").distinct().withColumn("key", KEYS[mode]("version"))
    return keyed.withColumn("kr", F.dense_rank().over(Window.partitionBy("tool").orderBy("key")))


def endpoint_bounds(points_ranked: DataFrame, endpoints: DataFrame, mode: str = "full") -> DataFrame:
    """(tool, endpoint, n_lt, n_le): number of distinct point keys below / not above it."""
    ends = endpoints.select("tool", "endpoint").distinct().withColumn("key", KEYS[mode]("endpoint"))
    stacked = points_ranked.select(
        "tool", "key", F.col("kr"), F.lit(None).cast("string").alias("endpoint")
    ).unionByName(ends.select("tool", "key", F.lit(None).cast("int").alias("kr"), "endpoint"))
    is_end = F.col("endpoint").isNotNull()
    # At equal keys: points first gives "not above", endpoints first gives "below".
    le = Window.partitionBy("tool").orderBy(F.col("key"), is_end.cast("int")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lt = Window.partitionBy("tool").orderBy(F.col("key"), (~is_end).cast("int")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        stacked.withColumn("n_le", F.coalesce(F.max("kr").over(le), F.lit(0)))
        .withColumn("n_lt", F.coalesce(F.max("kr").over(lt), F.lit(0)))
        .filter(is_end)
        .select("tool", "endpoint", "n_lt", "n_le")
    )


def expand_ranges(ranges: DataFrame, points: DataFrame, keys: list[str], mode: str = "full") -> DataFrame:
    """Pairs of range owners and the points their ranges cover.

    ``ranges``: ``keys`` + tool, from_version, to_version, to_inclusive and optionally
    from_inclusive (default true); a null end is open. ``points``: tool, version.
    ``mode`` "full" compares SemVer keys, "core" only (major, minor, patch).
    Returns distinct ``keys`` + tool, version where the version lies in any of the
    owner's ranges.
    """
    if "from_inclusive" not in ranges.columns:
        ranges = ranges.withColumn("from_inclusive", F.lit(True))
    pr = ranked_points(points, mode)
    n_points = pr.groupBy("tool").agg(F.max("kr").alias("n_keys"))
    endpoints = ranges.select("tool", F.col("from_version").alias("endpoint")).unionByName(
        ranges.select("tool", F.col("to_version").alias("endpoint"))
    ).filter(F.col("endpoint").isNotNull())
    bounds = endpoint_bounds(pr, endpoints, mode)
    lo_b = bounds.select(
        "tool", F.col("endpoint").alias("from_version"), F.col("n_lt").alias("from_lt"), F.col("n_le").alias("from_le")
    )
    hi_b = bounds.select(
        "tool", F.col("endpoint").alias("to_version"), F.col("n_lt").alias("to_lt"), F.col("n_le").alias("to_le")
    )
    r = (
        ranges.join(n_points, "tool", "inner")
        .join(lo_b, ["tool", "from_version"], "left")
        .join(hi_b, ["tool", "to_version"], "left")
    )
    lo = (
        F.when(F.col("from_version").isNull(), F.lit(1))
        .when(F.col("from_inclusive"), F.col("from_lt") + 1)
        .otherwise(F.col("from_le") + 1)
    )
    hi = (
        F.when(F.col("to_version").isNull(), F.col("n_keys"))
        .when(F.col("to_inclusive"), F.col("to_le"))
        .otherwise(F.col("to_lt"))
    )
    spans = r.select(*keys, "tool", lo.alias("lo"), hi.alias("hi")).filter(F.col("lo") <= F.col("hi"))
    covered = spans.select(*keys, "tool", F.explode(F.sequence("lo", "hi")).alias("kr")).distinct()
    # Each version has one rank, so the join yields distinct (owner, version) pairs.
    return covered.join(pr.select("tool", "kr", "version"), ["tool", "kr"]).select(*keys, "tool", "version")
