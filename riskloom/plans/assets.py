"""Asset inventory: full sync from the export, exposure, end-of-life timeline, alerts.

CVE counts per asset are pre-aggregated per (tool, version) before they meet the asset
table, and range matching of CVEs against versions in use goes through the
rank-interval join over the distinct versions in use, so neither side is multiplied out
before the final key join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.version import strip_ws
from riskloom.operators.ranking import global_position, top_k
from riskloom.operators.version_ranges import expand_ranges
from riskloom.plans.cves import cve_counts, range_rows
from riskloom.plans.gold import cve_risk

ASSET_KEY = ["tool_name", "project_name", "environment"]
ASSET_COLUMNS = [
    "tool_name", "project_name", "environment", "version_in_use", "department", "team_name", "owner_email",
    "registered_at", "updated_at",
]


class AssetSync(NamedTuple):
    table: DataFrame
    rejected: DataFrame


def _clean(c: str) -> Column:
    v = strip_ws(F.col(c))
    return F.when(v != "", v)


def asset_inventory_sync(export: DataFrame, registry: DataFrame, release_rows: DataFrame, as_of_ts: Column) -> AssetSync:
    """The asset table after a full sync from the export, and the rejected export rows.

    Valid export rows (tool, project and version present; tool known among releases
    unless no release is known) replace the registry: changed keys are updated, new
    keys inserted with ``registered_at`` = as_of, and keys absent from the export are
    deleted. When no export row is valid the registry is kept unchanged.
    """
    cleaned = export.select(
        *[_clean(c).alias(c) for c in ("tool_name", "project_name", "version_in_use", "owner_email", "department", "team_name")],
        F.coalesce(_clean("environment"), F.lit("production")).alias("environment"),
        "exported_at",
    )
    tools = release_rows.select("tool_name").distinct()
    any_tool = tools.exists()
    marked = cleaned.join(tools.withColumn("_known", F.lit(True)), "tool_name", "left")
    present = F.col("tool_name").isNotNull() & F.col("project_name").isNotNull() & F.col("version_in_use").isNotNull()
    reason = (
        F.when(F.col("tool_name").isNull(), F.lit("missing tool_name"))
        .when(F.col("project_name").isNull(), F.lit("missing project_name"))
        .when(F.col("version_in_use").isNull(), F.lit("missing version_in_use"))
        .when(F.col("_known").isNull() & any_tool, F.lit("unknown tool"))
    )
    flagged = marked.withColumn("reject_reason", reason)
    valid = flagged.filter(F.col("reject_reason").isNull() & present)
    rejected = flagged.filter(F.col("reject_reason").isNotNull()).drop("_known")

    latest = valid.groupBy(*ASSET_KEY).agg(
        F.max(F.struct("exported_at", "version_in_use", "owner_email", "department", "team_name")).alias("w")
    )
    reg = registry.select(*ASSET_KEY, "registered_at").groupBy(*ASSET_KEY).agg(F.min("registered_at").alias("registered_at"))
    synced = latest.join(reg, ASSET_KEY, "left").select(
        *ASSET_KEY,
        F.col("w.version_in_use").alias("version_in_use"),
        F.col("w.department").alias("department"),
        F.col("w.team_name").alias("team_name"),
        F.col("w.owner_email").alias("owner_email"),
        F.coalesce("registered_at", as_of_ts).alias("registered_at"),
        as_of_ts.alias("updated_at"),
    )
    has_valid = valid.exists()
    kept = registry.select(*ASSET_COLUMNS).distinct().filter(~has_valid)
    return AssetSync(synced.filter(has_valid).unionByName(kept), rejected)


def asset_risk_overview(assets: DataFrame, releases: DataFrame, cve_rows: DataFrame, gold: DataFrame) -> DataFrame:
    """Counts of serious CVEs for each asset whose version in use is a known release, worst first."""
    in_use = assets.select("tool_name", F.col("version_in_use").alias("version")).distinct()
    known = in_use.join(releases.select("tool_name", "version"), ["tool_name", "version"], "left_semi")
    exp = cve_counts(cve_rows, known, {"n_critical": F.col("severity") == "Critical", "n_high": F.col("severity") == "High"})
    exp = exp.withColumnRenamed("version", "version_in_use")
    j = (
        assets.join(exp, ["tool_name", "version_in_use"], "left")
        .join(gold.select("tool_name", "latest_version", "eol_date"), "tool_name", "left")
    )
    base = j.select(
        "tool_name", "project_name", "environment", "version_in_use", "department", "team_name",
        "latest_version", "eol_date",
        F.coalesce("n_critical", F.lit(0)).cast("bigint").alias("n_critical"),
        F.coalesce("n_high", F.lit(0)).cast("bigint").alias("n_high"),
    ).withColumn("cve_risk", cve_risk(F.col("n_critical"), F.col("n_high")))
    return global_position(
        base, [F.col("n_critical").desc(), F.col("n_high").desc(), F.col("tool_name"), F.col("project_name"), F.col("environment")]
    )


def action_for(days: Column) -> Column:
    return F.when(days < 30, F.lit("Immediate")).when(days < 90, F.lit("Plan")).otherwise(F.lit("Monitor"))


def asset_eol_timeline(assets: DataFrame, eol: DataFrame, as_of_date: Column) -> DataFrame:
    j = assets.join(eol.filter(F.col("eol_date").isNotNull()).select("tool_name", "eol_date"), "tool_name")
    g = j.groupBy("tool_name", "version_in_use", "eol_date").agg(F.count(F.lit(1)).cast("bigint").alias("asset_count"))
    days = F.datediff(F.col("eol_date"), as_of_date)
    return g.select("tool_name", "version_in_use", "eol_date", "asset_count", days.alias("days_remaining"), action_for(days).alias("action"))


def asset_risk_level(overview: DataFrame, as_of_date: Column) -> DataFrame:
    days = F.datediff(F.col("eol_date"), as_of_date)
    o = overview.withColumn("days", days)
    risk = (
        F.when((F.col("n_critical") >= 1) | F.coalesce(F.col("days") <= 0, F.lit(False)), F.lit("HIGH"))
        .when((F.col("n_high") >= 2) | F.coalesce(F.col("days") <= 90, F.lit(False)), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    return o.select("tool_name", "project_name", "environment", "n_critical", "n_high", "days", risk.alias("asset_risk"))


def cve_affected_assets(assets: DataFrame, affected: DataFrame) -> DataFrame:
    a = assets.select("tool_name", "project_name", "environment", F.col("version_in_use").alias("version"), "owner_email", "team_name")
    return affected.join(a, ["tool_name", "version"]).select(
        "cve_id", "tool_name", "project_name", "environment", F.col("version").alias("version_in_use"), "owner_email", "team_name"
    )


def is_critical() -> Column:
    """Whether a row's severity or score makes it a critical match."""
    return F.lower("severity").isin("critical", "high") | F.coalesce(F.col("cvss_score") >= 7.0, F.lit(False))


def alert_matches(assets: DataFrame, cve_rows: DataFrame) -> DataFrame:
    """CVE rows × assets where the tool matches (case-insensitively) and a range of the
    CVE covers the version in use."""
    a = assets.withColumn("tool", F.lower("tool_name"))
    points = a.select("tool", F.col("version_in_use").alias("version"))
    ranges = range_rows(cve_rows).withColumn("tool", F.lower("tool"))
    hits = expand_ranges(ranges, points, ["cve_id"]).withColumnRenamed("version", "version_in_use")
    cves = cve_rows.select("cve_id", F.lower("tool_name").alias("tool"), "severity", "cvss_score", "published_at")
    j = hits.join(cves, ["cve_id", "tool"]).join(a, ["tool", "version_in_use"])
    return j.select(
        "cve_id", "tool_name", "project_name", "environment", "version_in_use", "severity", "cvss_score",
        is_critical().alias("is_critical"), "owner_email", "published_at",
    )


def _bounded_join(values: DataFrame, group: str, value: str, limit_chars: int) -> DataFrame:
    """(group, joined): distinct values ascending joined with ', ', cut to ``limit_chars``.

    All but one value take at least three characters with their separator (one may be empty), so
    only the smallest ``limit_chars // 3 + 2`` values per group can reach the cut; the rest are
    dropped before collecting.
    """
    d = values.select(group, value).filter(F.col(value).isNotNull()).distinct()
    keep = top_k(d, [group], [F.col(value)], limit_chars // 3 + 2, rank_name="_r")
    agg = keep.groupBy(group).agg(F.array_sort(F.collect_list(value)).alias("_vals"))
    return agg.select(group, F.substring(F.array_join("_vals", ", "), 1, limit_chars).alias(value))


def alert_batch(rows: DataFrame, as_of_ts: Column) -> DataFrame:
    """The rows (CVEs or their matches) of critical and high CVEs of the last 24 hours. Taken from the
    CVEs, it spares matching all others with the inventory."""
    return rows.filter(
        F.col("severity").isin("Critical", "High")
        & (F.col("published_at") >= as_of_ts - F.expr("INTERVAL 24 HOURS")) & (F.col("published_at") < as_of_ts)
    )


def alert_history(matches: DataFrame, as_of_ts: Column) -> DataFrame:
    batch = alert_batch(matches, as_of_ts)
    any_critical = batch.select(F.coalesce(F.max(F.col("is_critical").cast("int")), F.lit(0))).scalar()
    tools = batch.select("tool_name").distinct()
    ids = _bounded_join(batch, "tool_name", "cve_id", 2000).withColumnRenamed("cve_id", "cve_ids")
    owners = _bounded_join(batch, "tool_name", "owner_email", 1000).withColumnRenamed("owner_email", "recipients")
    return tools.join(ids, "tool_name", "left").join(owners, "tool_name", "left").select(
        "tool_name", "cve_ids",
        F.coalesce("recipients", F.lit("")).alias("recipients"),
        F.when(any_critical > 0, F.lit("Critical")).otherwise(F.lit("High")).alias("severity"),
        F.lit("sent").alias("status"),
    )


def alert_digest(matches: DataFrame) -> DataFrame:
    return matches.agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.count_if("is_critical").cast("bigint").alias("critical_matches"),
        F.count_distinct("owner_email").cast("bigint").alias("owners"),
        F.count_distinct("tool_name").cast("bigint").alias("tools"),
    )
