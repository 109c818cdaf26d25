"""The catalog of queries: one function per report, each taking (spark, base) where
``base`` is the folder of landed input tables, and returning a DataFrame.

Every function builds its plan on a ``Lake`` over ``base``; derived tables (silver
releases, silver CVEs, gold) are defined once in the lake and composed here. The few
queries that must run a job to answer (streams, snapshots, empty-table creation) write
into a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.lake import Lake
from riskloom.plans import assets as A
from riskloom.plans import cves as V
from riskloom.plans import gold as G
from riskloom.plans import history as H
from riskloom.plans import lifecycle as L
from riskloom.plans import patching as P
from riskloom.plans import quality as Q
from riskloom.plans import releases as R
from riskloom.plans import serving as S
from riskloom.session import run_folder

RELEASE_SLIM = ["tool_name", "version", "release_date", "source_type", "crawled_at"]


# ---- releases -------------------------------------------------------------------
def version_normalization(spark, base):
    return R.version_normalization(Lake(spark, base).release_build.normalized)


def release_rows(spark, base):
    return Lake(spark, base).release_build.rows.select(*R.RELEASE_ROW_COLUMNS)


def release_rejects(spark, base):
    return Lake(spark, base).release_build.rejects


def landing_json_quarantine(spark, base):
    lake = Lake(spark, base)

    def bad(df, source, key):
        return df.filter(~F.json_object_keys("raw_json").isNotNull()).select(
            F.lit(source).alias("source"), F.col(key).alias("landing_key"), "crawled_at",
            F.length("raw_json").cast("int").alias("raw_length"),
        )

    return bad(lake.release_landing, "release", "tool_name").unionByName(bad(lake.cve_landing, "cve", "cve_id"))


def breaking_sections(spark, base):
    return R.breaking_sections(Lake(spark, base).release_build.sectioned)


def classify_changes(spark, base):
    return R.classify_changes(Lake(spark, base).release_build.sectioned)


def release_issues(spark, base):
    return R.release_issues(Lake(spark, base).release_build.rows)


def release_landing_to_silver(spark, base):
    return Lake(spark, base).release_build.silver


def _split_builds(lake: Lake):
    landing = lake.release_landing
    return R.ReleaseBuild(landing.filter(F.col("processed"))), R.ReleaseBuild(landing.filter(~F.col("processed")))


def release_run_stats(spark, base):
    batch = R.ReleaseBuild(Lake(spark, base).release_landing.filter(~F.col("processed")))
    return R.run_stats(batch.parsed, batch.normalized)


def reprocess_releases(spark, base):
    return Lake(spark, base).release_build.rows.select(*RELEASE_SLIM)


def duplicate_keys_report(spark, base):
    return R.duplicate_keys_report(Lake(spark, base).release_build.normalized)


def semver_rank(spark, base):
    return G.semver_rank(Lake(spark, base).ranked_versions)


def latest_versions(spark, base):
    return Lake(spark, base).latest_versions.drop("latest_key")


# ---- CVEs -----------------------------------------------------------------------
def cve_flatten(spark, base):
    return Lake(spark, base).cve_build.flat


def cve_product_match(spark, base):
    return Lake(spark, base).cve_build.matches


def cve_ranges(spark, base):
    return Lake(spark, base).cve_build.ranges.select("cve_id", "tool_name", "affected_ranges", "fixed_in_version")


def cve_rows(spark, base):
    return Lake(spark, base).cve_build.rows


def cve_landing_to_silver(spark, base):
    lake = Lake(spark, base)
    return V.with_affected_versions(lake.cve_build.rows, lake.ranked_versions).withColumn(
        "affected_versions", F.coalesce("affected_versions", F.array().cast("array<string>"))
    )


def cve_affected_versions(spark, base):
    return Lake(spark, base).cve_affected_versions


def cve_revisions(spark, base):
    return V.cve_revisions(Lake(spark, base).cve_landing)


def cvss_enrichment_merge(spark, base):
    lake = Lake(spark, base)
    return V.enrich_scores(lake.cve_build.rows, lake.table("score_responses")).select(
        "cve_id", "tool_name", "cvss_score", "severity"
    )


def critical_last_24h(spark, base):
    lake = Lake(spark, base)
    return S.critical_last_24h(lake.cve_build.rows, lake.as_of_ts)


def cve_fix_times(spark, base):
    lake = Lake(spark, base)
    return P.cve_fix_times(lake.cve_build.rows, lake.release_build.rows)


def risk_history(spark, base):
    """Monthly, for the five years before the end of 2026."""
    lake = Lake(spark, base)
    return H.risk_history(lake.cve_build.rows, lake.release_build.rows, dt.date(2022, 1, 1), dt.date(2026, 12, 1))


# ---- gold and serving -------------------------------------------------------------
def gold_tool_summary(spark, base):
    return Lake(spark, base).gold


def tool_catalog(spark, base):
    lake = Lake(spark, base)
    return S.tool_catalog(lake.gold, lake.as_of_date)


def tool_search(spark, base):
    lake = Lake(spark, base)
    return S.tool_search(lake.gold, lake.requests)


def tool_detail(spark, base):
    lake = Lake(spark, base)
    return S.tool_detail(lake.gold, lake.cve_build.rows, lake.release_build.sectioned, lake.ranked_versions, lake.as_of_date)


def version_list(spark, base):
    lake = Lake(spark, base).store_releases()
    return S.version_list(lake.release_build.sectioned, lake.ranked_versions, lake.cve_build.rows)


def version_detail(spark, base):
    lake = Lake(spark, base)
    return S.version_detail(lake.cve_build.rows, lake.requests)


def risk_matrix(spark, base):
    return S.risk_matrix(Lake(spark, base).gold)


def compliance_score(spark, base):
    return S.compliance_score(Lake(spark, base).gold)


def stack_comparator(spark, base):
    lake = Lake(spark, base)
    return S.stack_comparator(
        lake.gold, lake.cve_build.rows, lake.requests, L.current_license(lake.table("license_events")),
        lake.compat_rows, lake.as_of_date,
    )


def missing_tools(spark, base):
    lake = Lake(spark, base)
    return S.missing_tools(lake.release_build.rows, lake.requests, lake.table("asset_export"))


def cve_list(spark, base):
    lake = Lake(spark, base)
    return S.cve_list(lake.cve_build.rows, lake.as_of_ts)


def cve_stats(spark, base):
    lake = Lake(spark, base)
    return S.cve_stats(lake.cve_build.rows, lake.as_of_ts)


def cve_severity_counts(spark, base):
    return S.cve_severity_counts(Lake(spark, base).cve_build.rows)


def cve_bulletins(spark, base):
    return S.cve_bulletins(Lake(spark, base).cve_build.rows)


def universal_search(spark, base):
    lake = Lake(spark, base).store_releases().store_cves()
    return S.universal_search(lake.cve_build.rows, lake.gold, lake.release_build.rows, lake.ranked_versions, lake.requests)


def daily_report(spark, base):
    lake = Lake(spark, base)
    return S.daily_report(lake.release_build.rows, lake.cve_build.rows, lake.as_of_ts, lake.as_of_date)


def breaking_recent(spark, base):
    lake = Lake(spark, base)
    return S.breaking_recent(lake.release_build.sectioned, lake.ranked_versions)


def changes_by_category(spark, base):
    return S.changes_by_category(R.classify_changes(Lake(spark, base).release_build.sectioned))


# ---- assets and alerts --------------------------------------------------------------
def asset_inventory_sync(spark, base):
    return Lake(spark, base).assets


def _overview(lake: Lake) -> DataFrame:
    return A.asset_risk_overview(lake.assets, lake.release_build.rows, lake.cve_build.rows, lake.gold)


def asset_risk_overview(spark, base):
    return _overview(Lake(spark, base).store_releases().store_cves())


def asset_eol_timeline(spark, base):
    lake = Lake(spark, base)
    return A.asset_eol_timeline(lake.assets, lake.eol_rows, lake.as_of_date)


def asset_risk_level(spark, base):
    lake = Lake(spark, base).store_releases().store_cves()
    return A.asset_risk_level(_overview(lake), lake.as_of_date)


def cve_affected_assets(spark, base):
    lake = Lake(spark, base)
    return A.cve_affected_assets(lake.assets, lake.cve_affected_versions)


def _matches(lake: Lake) -> DataFrame:
    return A.alert_matches(lake.assets, lake.cve_build.rows)


def alert_matches(spark, base):
    return _matches(Lake(spark, base)).drop("published_at")


def alert_history(spark, base):
    lake = Lake(spark, base).store_cves()
    return A.alert_history(A.alert_matches(lake.assets, A.alert_batch(lake.cve_build.rows, lake.as_of_ts)), lake.as_of_ts)


def alert_digest(spark, base):
    return A.alert_digest(_matches(Lake(spark, base)))


def asset_csv_export(spark, base):
    from riskloom.operators.export import csv_lines

    overview = _overview(Lake(spark, base).store_releases().store_cves())
    return csv_lines(overview, [F.col("position")])


def asset_patch_plan(spark, base):
    lake = Lake(spark, base).store_releases()
    return P.asset_patch_plan(lake.assets, lake.cve_build.rows, lake.release_build.sectioned)


# ---- lifecycle and compatibility ------------------------------------------------------
def eol_rows(spark, base):
    return Lake(spark, base).eol_rows


def eol_status(spark, base):
    lake = Lake(spark, base)
    return L.eol_status(lake.eol_rows, lake.as_of_date)


def eol_window(spark, base):
    lake = Lake(spark, base)
    return L.eol_window(lake.eol_rows, lake.as_of_date)


def eol_progress(spark, base):
    lake = Lake(spark, base)
    return L.eol_progress(lake.eol_rows, lake.as_of_date)


def compat_rows(spark, base):
    return Lake(spark, base).compat_rows


def compat_matrix(spark, base):
    return L.compat_matrix(Lake(spark, base).compat_rows)


def dependency_edges(spark, base):
    lake = Lake(spark, base)
    return L.dependency_edges(lake.gold, lake.compat_rows)


def eol_impacted_tools(spark, base):
    lake = Lake(spark, base)
    return L.eol_impacted_tools(lake.gold, L.dependency_edges(lake.gold, lake.compat_rows), lake.as_of_date)


def dependency_risk(spark, base):
    lake = Lake(spark, base)
    return L.dependency_risk(lake.gold, L.dependency_edges(lake.gold, lake.compat_rows))


def version_compatibility(spark, base):
    lake = Lake(spark, base)
    requested = S.version_requests(lake.requests, "version_detail").select("request_id", F.col("tool").alias("tool_name"), F.col("from_v").alias("version"))
    return L.version_compatibility(requested, lake.release_build.sectioned, lake.compat_rows)


def spec_matches(spark, base):
    lake = Lake(spark, base)
    return L.spec_matches(lake.gold, L.dependency_edges(lake.gold, lake.compat_rows))


def license_history(spark, base):
    return L.license_history(Lake(spark, base).table("license_events"))


# ---- data quality --------------------------------------------------------------------------
def _silver_cves(lake: Lake) -> DataFrame:
    return V.with_affected_versions(lake.cve_build.rows, lake.ranked_versions)


def dq_release_suite(spark, base):
    return Q.release_suite(Lake(spark, base).release_build.silver)


def dq_cve_suite(spark, base):
    return Q.cve_suite(_silver_cves(Lake(spark, base)))


# ---- exports, snapshots, tables, streams ------------------------------------------------
def markdown_table_export(spark, base):
    from riskloom.operators.export import markdown_lines

    lake = Lake(spark, base)
    return markdown_lines(S.risk_matrix(lake.gold), [F.col("position")])


def stream_release_ingest(spark, base):
    from riskloom.sources.tables import table_path
    from riskloom.streaming.ingest import release_table, start_release_stream

    root = run_folder(spark, "release-stream")
    q = start_release_stream(spark, table_path(base, "release_landing"), f"{root}/winners", f"{root}/rejects", f"{root}/checkpoint")
    q.awaitTermination()
    return release_table(spark, f"{root}/winners").select(*RELEASE_SLIM)


def stream_critical_alerts(spark, base):
    from riskloom.sources.tables import table_path
    from riskloom.streaming.ingest import alert_table, start_alert_stream

    lake = Lake(spark, base)
    root = run_folder(spark, "alert-stream")
    q = start_alert_stream(spark, table_path(base, "cve_landing"), lake.table("product_catalog"), f"{root}/alerts", f"{root}/checkpoint")
    q.awaitTermination()
    return alert_table(spark, f"{root}/alerts")


def tracker_latest_released(spark, base):
    from riskloom.plans.tracker import latest_released

    return latest_released(Lake(spark, base).table("tracker_versions"))
