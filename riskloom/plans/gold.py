"""Gold layer: version ranks, latest versions and the per-tool risk summary.

The CVE side is pre-aggregated to (tool, fixed_in_version, severity) counts before it
meets the one-row-per-tool latest-version table, so a tool owning a large share of all
CVE rows contributes a handful of rows to the join rather than all of its CVEs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.version import upgrade_risk, version_key


def semver_rank(ranked: DataFrame) -> DataFrame:
    return ranked.select("tool_name", "version", "rank")


def latest_versions(ranked: DataFrame) -> DataFrame:
    """Latest and previous version of each tool with the upgrade risk between them."""
    w = Window.partitionBy("tool_name").orderBy(F.col("rank").desc())
    top = (
        ranked.withColumn("pos", F.row_number().over(w))
        .withColumn("previous_version", F.lead("version").over(w))
        .withColumn("previous_key", F.lead("key").over(w))
        .filter(F.col("pos") == 1)
    )
    return top.select(
        "tool_name",
        F.col("version").alias("latest_version"),
        "previous_version",
        upgrade_risk(F.col("key"), F.col("previous_key")).alias("upgrade_risk"),
        F.col("key").alias("latest_key"),
    )


def cve_counts_by_fix(cve_rows: DataFrame) -> DataFrame:
    """(tool_name, fixed_in_version, n_critical, n_high) pre-aggregated CVE counts."""
    return cve_rows.groupBy("tool_name", "fixed_in_version").agg(
        F.count_if(F.col("severity") == "Critical").alias("n_critical"),
        F.count_if(F.col("severity") == "High").alias("n_high"),
    )


def gold_tool_summary(latest: DataFrame, cve_rows: DataFrame, eol: DataFrame) -> DataFrame:
    """One risk row per tool: latest versions, upgrade risk, EOL dates, active CVE counts.

    A CVE row is active when its fix is missing or later than the latest version;
    risk_level is CRITICAL when some CVE of the tool is fixed exactly in the latest
    version, else the upgrade risk.
    """
    fixes = cve_counts_by_fix(cve_rows)
    per_fix = fixes.join(latest.select("tool_name", "latest_version", "latest_key"), "tool_name")
    fixed = F.col("fixed_in_version")
    active = fixed.isNull() | (fixed == "") | (version_key(fixed) > F.col("latest_key"))
    per_tool = per_fix.groupBy("tool_name").agg(
        F.sum(F.when(active, F.col("n_critical")).otherwise(0)).alias("c"),
        F.sum(F.when(active, F.col("n_high")).otherwise(0)).alias("h"),
        F.max(F.coalesce(fixed == F.col("latest_version"), F.lit(False))).alias("fixes_latest"),
    )
    j = latest.join(per_tool, "tool_name", "left").join(
        eol.select("tool_name", "eol_date", "eos_date"), "tool_name", "left"
    )
    return j.select(
        "tool_name",
        "latest_version",
        "previous_version",
        F.when(F.coalesce("fixes_latest", F.lit(False)), F.lit("CRITICAL")).otherwise(F.col("upgrade_risk")).alias("risk_level"),
        "eol_date",
        "eos_date",
        F.coalesce("c", F.lit(0)).cast("int").alias("total_cve_critical"),
        F.coalesce("h", F.lit(0)).cast("int").alias("total_cve_high"),
    )


SUMMARY_VALUES = ["latest_version", "risk_level", "total_cve_critical", "total_cve_high"]


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The tools whose latest version, risk level or counts differ between two states of the
    summary, with the values of both. Tools without a row before are new."""
    old = before.select("tool_name", F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in SUMMARY_VALUES])
    both = after.select("tool_name", *SUMMARY_VALUES).join(old, "tool_name", "left")
    same = F.lit(True)
    for c in SUMMARY_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return both.filter(F.col("known").isNull() | ~same).select(
        "tool_name", F.when(F.col("known").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        *[name for c in SUMMARY_VALUES for name in (c, f"old_{c}")],
    )


def lifecycle_status(eol_date, as_of_date) -> F.Column:
    """EOL before as_of, Maintenance within 90 days after it, else Active (null → Active)."""
    return (
        F.when(eol_date.isNull(), F.lit("Active"))
        .when(eol_date < as_of_date, F.lit("EOL"))
        .when(eol_date < F.date_add(as_of_date, 90), F.lit("Maintenance"))
        .otherwise(F.lit("Active"))
    )


def cve_risk(n_critical, n_high) -> F.Column:
    return (
        F.when(n_critical > 0, F.lit("critical"))
        .when(n_high > 3, F.lit("high"))
        .when(n_high > 0, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def severity_order(c) -> F.Column:
    """Position of a cve_risk level in the order critical, high, medium, low."""
    return F.array_position(F.array(*[F.lit(x) for x in ("critical", "high", "medium", "low")]), c)
