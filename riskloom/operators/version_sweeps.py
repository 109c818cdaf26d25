"""Questions about versions answered by one sweep in version order.

Pairing every affected range with every release it covers only to count the pairs, or every
fix with every later release only to find the first, makes far more rows than the answer has.
Here all marks of a tool (releases, ends of ranges, fixes) are reduced to distinct ones, sorted
once in version order, and answered by running sums and minima over that order. A sweep holds
the distinct versions that are named for a tool, not its vulnerabilities or its assets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.version import version_key

# Where a mark stands among marks of the same version: before it, at it or after it.
BEFORE, AT, AFTER = 0, 1, 2


def _mark(version: Column, side: Column | int, open_end: int | None = None) -> Column:
    """An orderable mark beside a version. A null version lies before (0) or after (2) all others."""
    level = F.lit(1) if open_end is None else F.when(version.isNull(), F.lit(open_end)).otherwise(F.lit(1))
    return F.struct(level.alias("level"), version_key(version).alias("key"), (F.lit(side) if isinstance(side, int) else side).alias("side"))


def _spans(ranges: Column) -> Column:
    """The ranges of one owner as sorted pairs of marks, without empty ones."""
    return F.array_sort(F.filter(
        F.transform(ranges, lambda r: F.struct(
            _mark(r["from_version"], F.when(r["from_inclusive"], F.lit(BEFORE)).otherwise(F.lit(AFTER)), 0).alias("start"),
            _mark(r["to_version"], F.when(r["to_inclusive"], F.lit(AFTER)).otherwise(F.lit(BEFORE)), 2).alias("stop"),
        )),
        lambda s: s["start"] < s["stop"],
    ))


def _pieces(spans: Column) -> Column:
    """The spans of one owner cut so that no version lies in two of them."""
    return F.filter(
        F.transform(spans, lambda s, i: F.struct(
            F.greatest(s["start"], F.coalesce(F.array_max(F.transform(F.slice(spans, F.lit(1), i), lambda e: e["stop"])), s["start"])).alias("start"),
            s["stop"].alias("stop"),
        )),
        lambda s: s["start"] < s["stop"],
    )


def covered_counts(owners: DataFrame, points: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """For every distinct point (tool, version): how many owners have a range that covers it.

    ``owners``: tool and ranges, a list of (from_version, to_version, from_inclusive,
    to_inclusive) in which a null end is open. ``counts`` names the columns to return, each
    counting the owners for which its condition is true. An owner counts once however many of
    its ranges cover the point. Points that nothing covers have zeros.
    """
    names = list(counts)
    # Keys of versions are costly and every span is looked at several times, so spans are a column of their own.
    spans = owners.select("tool", *[F.coalesce(c, F.lit(False)).cast("int").alias(n) for n, c in counts.items()], _spans(F.col("ranges")).alias("spans"))
    pieces = spans.select("tool", *names, F.explode(_pieces(F.col("spans"))).alias("piece"))
    pieces = pieces.filter(F.greatest(*names, F.lit(0)) > 0)
    steps = pieces.select("tool", *names, F.explode(F.array(
        F.struct(F.col("piece.start").alias("mark"), F.lit(1).alias("step")), F.struct(F.col("piece.stop").alias("mark"), F.lit(-1).alias("step")),
    )).alias("s")).groupBy("tool", F.col("s.mark").alias("mark")).agg(*[F.sum(F.col(n) * F.col("s.step")).alias(n) for n in names])
    marks = points.select("tool", "version").distinct().withColumn("mark", _mark(F.col("version"), AT)).withColumn("is_point", F.lit(True))
    upto = Window.partitionBy("tool").orderBy("mark").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        marks.unionByName(steps, allowMissingColumns=True)
        .select("tool", "version", "is_point", *[F.coalesce(F.sum(n).over(upto), F.lit(0)).cast("bigint").alias(n) for n in names])
        .filter("is_point").drop("is_point")
    )


def earliest_from(versions: DataFrame, releases: DataFrame, value: str) -> DataFrame:
    """(tool, version, ``value``): the least value of all releases of the tool that aren't lower
    than the version; null when there is none. Versions that compare equal count as not lower."""
    asked = versions.select("tool", "version").distinct().withColumn("asked", F.lit(True))
    known = releases.filter(F.col(value).isNotNull()).groupBy("tool", "version").agg(F.min(value).alias(value)).withColumn("asked", F.lit(False))
    down = Window.partitionBy("tool").orderBy(F.desc("key"), "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        asked.unionByName(known, allowMissingColumns=True).withColumn("key", version_key("version"))
        .withColumn(value, F.min(value).over(down)).filter("asked").select("tool", "version", value)
    )
