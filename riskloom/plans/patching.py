"""Patches: which release each exposed asset should move to, and how fast tools ship fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.version import version_key
from riskloom.operators.version_sweeps import earliest_from
from riskloom.plans.cves import cve_counts

SERIOUS = ["Critical", "High"]


def upgrade_effort(n_breaking: Column) -> Column:
    """High above five breaking changes, Medium above two, else Low; null without a number."""
    return F.when(n_breaking > 5, F.lit("High")).when(n_breaking > 2, F.lit("Medium")).when(n_breaking.isNotNull(), F.lit("Low"))


def asset_patch_plan(assets: DataFrame, cve_rows: DataFrame, sectioned: DataFrame) -> DataFrame:
    """For each asset with a serious CVE: the nearest newer release without one.

    Serious CVEs are counted for all releases and versions in use in one sweep. A second one,
    from the newest version down, carries the last clean release and the breaking changes
    above it, so each version in use finds its target and the changes on the way to it.
    """
    releases = sectioned.select(F.col("tool_name").alias("tool"), "version", F.size("breaking_changes").alias("n_breaking"))
    in_use = assets.select(F.col("tool_name").alias("tool"), F.col("version_in_use").alias("version")).distinct()
    points = releases.select("tool", "version").unionByName(in_use).withColumnRenamed("tool", "tool_name")
    counts = cve_counts(cve_rows, points, {"n_serious": F.col("severity").isin(SERIOUS)}).withColumnRenamed("tool_name", "tool")

    marks = releases.withColumn("is_release", F.lit(True)).unionByName(in_use.withColumn("is_release", F.lit(False)), allowMissingColumns=True)
    marks = marks.join(counts, ["tool", "version"]).withColumn("key", version_key("version"))
    down = Window.partitionBy("tool").orderBy(F.desc("key"), "is_release", F.desc("version"))
    above = F.coalesce(F.sum("n_breaking").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    clean = F.col("is_release") & F.col("key.is_release") & (F.col("n_serious") == 0)
    target = F.last(F.when(clean, F.struct("version", "above")), ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    plans = (
        marks.withColumn("above", above).withColumn("target", target).filter(~F.col("is_release") & (F.col("n_serious") > 0))
        .select(
            F.col("tool").alias("tool_name"), F.col("version").alias("version_in_use"), "n_serious", F.col("target.version").alias("target_version"),
            (F.col("above") - F.col("target.above")).alias("n_breaking"),
        )
    )
    return assets.join(plans, ["tool_name", "version_in_use"]).select(
        "tool_name", "project_name", "environment", "version_in_use", "owner_email", "n_serious", "target_version", "n_breaking",
        upgrade_effort(F.col("n_breaking")).alias("effort"),
    )


def first_fixes(cve_rows: DataFrame, release_rows: DataFrame) -> DataFrame:
    """CVE rows with a publication time, and the date of the first release that has the fix (``fixed_on``)."""
    dated = cve_rows.filter(F.col("published_at").isNotNull()).select("tool_name", "severity", "published_at", "fixed_in_version")
    fixes = dated.filter(F.col("fixed_in_version") != "").select(F.col("tool_name").alias("tool"), F.col("fixed_in_version").alias("version"))
    first = earliest_from(fixes, release_rows.select(F.col("tool_name").alias("tool"), "version", "release_date"), "release_date")
    first = first.select(F.col("tool").alias("tool_name"), F.col("version").alias("fixed_in_version"), F.col("release_date").alias("fixed_on"))
    return dated.join(first, ["tool_name", "fixed_in_version"], "left")


def cve_fix_times(cve_rows: DataFrame, release_rows: DataFrame) -> DataFrame:
    """Days from a CVE's publication to the first release with the fix, by tool. Counts of equal
    days travel through the shuffle, not the CVEs, so the median is exact and a hot tool cheap."""
    days = F.datediff("fixed_on", F.to_date("published_at"))
    return first_fixes(cve_rows, release_rows).withColumn("days", days).groupBy("tool_name").agg(
        F.count("days").alias("n_fixed"), F.count_if(F.col("days").isNull()).alias("n_open"),
        F.percentile("days", F.lit(0.5)).alias("median_days"), F.max("days").alias("max_days"),
    )
