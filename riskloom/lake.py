"""A lake of landed inputs and the derived tables every query builds on.

``Lake(spark, base)`` reads the landed inputs under ``base`` and exposes the derived
tables (silver releases, silver CVEs, gold summary, ...) as lazily built DataFrames.
Each derived table is defined once and shared by all queries of the lake, so a job that
asks for several outputs composes them into plans that reuse the same definitions.
No Spark job runs here unless a report asks to store a shared table first.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import stored
from riskloom.sources.tables import read_input

# Reference instant of time-relative reports (UTC).
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


class Lake:
    def __init__(self, spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.base = base
        self.as_of = as_of

    # ---- shared storage for report runs -------------------------------------------
    def persist_core(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> "Lake":
        """Keep the tables most reports share (current releases with sections, ranked
        versions, CVE rows) in executor storage while many reports are built from this
        lake, so each is computed once rather than once per report. Lost blocks are
        recomputed from the landing tables. Call ``unpersist_core`` when done."""
        self._persisted = [self.release_build.sectioned, self.ranked_versions, self.cve_build.rows]
        for df in self._persisted:
            df.persist(level)
        return self

    def unpersist_core(self) -> None:
        for df in getattr(self, "_persisted", []):
            df.unpersist()
        self._persisted = []

    # ---- shared tables of one report ------------------------------------------------
    def store_releases(self) -> "Lake":
        """Compute the current releases once, for a report that reads them several times.
        Bodies and issues aren't kept."""
        build = self.release_build
        build.rows = build.sectioned = stored(build.sectioned.select("tool_name", "version", "release_date", "breaking_changes", "deprecated_apis"), "releases")
        return self

    def store_cves(self) -> "Lake":
        """Compute the CVE rows once, for a report that reads them several times."""
        self.cve_build.rows = stored(self.cve_build.rows, "cves")
        return self

    # ---- time parameters -------------------------------------------------------
    @property
    def as_of_ts(self):
        return F.lit(self.as_of).cast("timestamp")

    @property
    def as_of_date(self):
        return F.lit(self.as_of.date()).cast("date")

    # ---- inputs ----------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.base, name)

    @cached_property
    def release_landing(self) -> DataFrame:
        return self.table("release_landing")

    @cached_property
    def cve_landing(self) -> DataFrame:
        return self.table("cve_landing")

    # ---- releases --------------------------------------------------------------
    @cached_property
    def release_build(self):
        from riskloom.plans.releases import ReleaseBuild

        return ReleaseBuild(self.release_landing)

    @cached_property
    def ranked_versions(self) -> DataFrame:
        from riskloom.plans.releases import semver_ranked

        return semver_ranked(self.release_build.rows)

    # ---- CVEs ------------------------------------------------------------------
    @cached_property
    def cve_build(self):
        from riskloom.plans.cves import CveBuild

        return CveBuild(self.cve_landing, self.table("product_catalog"))

    @cached_property
    def cve_affected_versions(self) -> DataFrame:
        from riskloom.plans.cves import affected_release_versions

        return affected_release_versions(self.cve_build.rows, self.ranked_versions)

    # ---- reference data --------------------------------------------------------
    @cached_property
    def eol_rows(self) -> DataFrame:
        from riskloom.plans.lifecycle import eol_rows

        return eol_rows(self.table("eol_entries"))

    @cached_property
    def compat_rows(self) -> DataFrame:
        from riskloom.plans.lifecycle import compat_rows

        return compat_rows(self.table("compat_docs"))

    # ---- gold ------------------------------------------------------------------
    @cached_property
    def latest_versions(self) -> DataFrame:
        from riskloom.plans.gold import latest_versions

        return latest_versions(self.ranked_versions)

    @cached_property
    def gold(self) -> DataFrame:
        from riskloom.plans.gold import gold_tool_summary

        return gold_tool_summary(self.latest_versions, self.cve_build.rows, self.eol_rows)

    # ---- assets ----------------------------------------------------------------
    @cached_property
    def asset_sync(self):
        from riskloom.plans.assets import asset_inventory_sync

        return asset_inventory_sync(
            self.table("asset_export"), self.table("asset_registry"), self.release_build.rows, self.as_of_ts
        )

    @cached_property
    def assets(self) -> DataFrame:
        return self.asset_sync.table

    # ---- requests --------------------------------------------------------------
    @cached_property
    def requests(self) -> DataFrame:
        return self.table("api_requests")
