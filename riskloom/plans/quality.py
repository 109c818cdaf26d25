"""Data-quality suites evaluated in one aggregation pass per table.

Each suite is a list of checks. Schema checks (column exists) are decided from the
DataFrame's schema; every ratio check of a suite becomes one conditional count inside a
single ``groupBy(tool_name).agg(...)``, so a suite costs one scan and one shuffle of
per-tool partial counts whatever the number of checks. Results are one row per
(tool_name, check) with ``success`` and ``unexpected`` (failing rows).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(Exception):
    """Raised when a suite has failing checks and the caller asked to fail."""

    def __init__(self, suite: str, failures: list[tuple], count: int):
        self.suite = suite
        self.failures = failures
        self.count = count
        super().__init__(f"{suite}: {count} failing checks, e.g. {failures[:5]}")


@dataclass(frozen=True)
class Check:
    name: str
    unexpected: Column | None = None   # rows failing the check (null for schema checks)
    require_any: Column | None = None  # the check fails when no row satisfies this
    mostly: float = 1.0                # least share of the rows with a value that must pass
    counted: Column | None = None      # rows with a value (all rows when absent)


def exists(col: str) -> Check:
    return Check(f"exists:{col}")


def not_null(col: str, mostly: float = 1.0) -> Check:
    return Check(f"not_null:{col}", F.col(col).isNull(), mostly=mostly)


def regex(col: str, pattern: str, require_non_null: bool, mostly: float = 1.0) -> Check:
    return Check(f"regex:{col}", F.col(col).isNotNull() & ~F.col(col).rlike(pattern),
                 F.col(col).isNotNull() if require_non_null else None, mostly, F.col(col).isNotNull())


def length_between(col: str, lo: int, hi: int) -> Check:
    n = F.length(col)
    return Check(f"length:{col}", F.col(col).isNotNull() & ((n < lo) | (n > hi)))


def value_between(col: str, lo: float, hi: float) -> Check:
    return Check(f"between:{col}", F.col(col).isNotNull() & ((F.col(col) < lo) | (F.col(col) > hi)))


def row_count() -> Check:
    return Check("row_count", F.lit(False), F.lit(True))


def run_suite(table: DataFrame, checks: list[Check], unique_key: list[str] | None = None) -> DataFrame:
    """(tool_name, check, success, unexpected) for every tool present in ``table``."""
    aggs = []
    for i, c in enumerate(checks):
        if c.name.startswith("exists:"):
            continue
        aggs.append(F.count_if(c.unexpected).alias(f"u{i}"))
        if c.mostly < 1:
            aggs.append(F.count_if(F.lit(True) if c.counted is None else c.counted).alias(f"n{i}"))
        if c.require_any is not None:
            aggs.append(F.count_if(c.require_any).alias(f"a{i}"))
    per_tool = table.groupBy("tool_name").agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    if unique_key:
        dup = (
            table.groupBy(*unique_key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            .groupBy("tool_name").agg(F.sum("_n").alias("_dup"))
        )
        per_tool = per_tool.join(dup, "tool_name", "left")
    entries = []
    for i, c in enumerate(checks):
        if c.name.startswith("exists:"):
            col = c.name.split(":", 1)[1]
            entries.append(F.struct(F.lit(c.name).alias("check"), F.lit(col in table.columns).alias("success"), F.lit(0).cast("bigint").alias("unexpected")))
            continue
        unexpected = F.col(f"u{i}").cast("bigint")
        ok = unexpected == 0 if c.mostly == 1 else F.col(f"n{i}") - unexpected >= F.col(f"n{i}") * c.mostly
        if c.require_any is not None:
            ok = ok & (F.col(f"a{i}") > 0)
        entries.append(F.struct(F.lit(c.name).alias("check"), ok.alias("success"), unexpected.alias("unexpected")))
    if unique_key:
        u = F.coalesce(F.col("_dup"), F.lit(0)).cast("bigint")
        entries.append(F.struct(F.lit("unique:" + ",".join(unique_key)).alias("check"), (u == 0).alias("success"), u.alias("unexpected")))
    return per_tool.select("tool_name", F.explode(F.array(*entries)).alias("r")).select(
        "tool_name", F.col("r.check").alias("check"), F.col("r.success").alias("success"), F.col("r.unexpected").alias("unexpected")
    )


def release_suite(silver_releases: DataFrame) -> DataFrame:
    checks = [
        exists("tool_name"), exists("version"), exists("release_date"), exists("issues"), exists("breaking_changes"),
        not_null("tool_name"), not_null("version"),
        regex("version", r"^\d+\.\d+", require_non_null=True),
        length_between("tool_name", 2, 100),
        row_count(),
    ]
    return run_suite(silver_releases, checks, unique_key=["tool_name", "version"])


def cve_suite(silver_cves: DataFrame) -> DataFrame:
    checks = [
        exists("cve_id"), exists("tool_name"), exists("affected_versions"), exists("cvss_score"), exists("severity"),
        not_null("cve_id"), not_null("tool_name"), not_null("severity"),
        regex("cve_id", r"^CVE-\d{4}-\d{4,}$", require_non_null=False),
        value_between("cvss_score", 0.0, 10.0),
    ]
    return run_suite(silver_cves, checks, unique_key=["cve_id", "tool_name"])


def blog_suite(silver_blogs: DataFrame) -> DataFrame:
    checks = [
        exists("tool_name"), exists("title"), exists("url"), exists("published_date"), exists("source_feed"),
        not_null("url"), not_null("published_date"), not_null("tool_name"), not_null("title"),
        row_count(),
    ]
    return run_suite(silver_blogs, checks)


def pass_ratios(table: DataFrame, checks: list[Check]) -> DataFrame:
    """(tool_name, check, checked, passed, ratio, success): the share of a tool's rows, of those
    with a value where a check asks for one, that pass. Without such rows a check fails."""
    counts = [F.count_if(F.lit(True) if c.counted is None else c.counted).alias(f"n{i}") for i, c in enumerate(checks)]
    failed = [F.count_if(c.unexpected).alias(f"u{i}") for i, c in enumerate(checks)]
    results = F.array(*[
        F.struct(F.lit(c.name).alias("check"), F.col(f"n{i}").alias("checked"), (F.col(f"n{i}") - F.col(f"u{i}")).alias("passed"), F.lit(c.mostly).alias("mostly"))
        for i, c in enumerate(checks)
    ])
    ratio = F.try_divide(F.col("passed"), F.col("checked"))
    return table.groupBy("tool_name").agg(*counts, *failed).select("tool_name", F.explode(results).alias("r")).select("tool_name", "r.*").select(
        "tool_name", "check", "checked", "passed", ratio.alias("ratio"), F.coalesce(ratio >= F.col("mostly"), F.lit(False)).alias("success")
    )


def tolerant_suites(releases: DataFrame, cves: DataFrame, blogs: DataFrame, mostly: float = 0.95) -> DataFrame:
    """Pass ratios of silver columns in which some missing or odd values are normal."""
    suites = {
        "releases": (releases, [not_null("release_date", mostly), regex("version", r"^\d+\.\d+", False, mostly)]),
        "cves": (cves, [not_null("cvss_score", mostly), not_null("published_at", mostly), regex("cve_id", r"^CVE-\d{4}-\d{4,}$", False, mostly)]),
        "blogs": (blogs, [not_null("title", mostly)]),
    }
    return reduce(DataFrame.unionByName, [pass_ratios(table, checks).select(F.lit(name).alias("suite"), "*") for name, (table, checks) in suites.items()])


def summary(results: dict[str, DataFrame]) -> DataFrame:
    """(suite, tool_name, total, passed, failed, success, success_percent)."""
    stacked = None
    for suite, df in results.items():
        s = df.withColumn("suite", F.lit(suite))
        stacked = s if stacked is None else stacked.unionByName(s)
    agg = stacked.groupBy("suite", "tool_name").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("success").alias("passed"), F.count_if(~F.col("success")).alias("failed")
    )
    pct = F.round(F.col("passed").cast("decimal(20,0)") * 100 / F.col("total").cast("decimal(20,0)"), 1).cast("double")
    return agg.select(
        "suite", "tool_name", F.col("total").cast("bigint"), F.col("passed").cast("bigint"), F.col("failed").cast("bigint"),
        (F.col("failed") == 0).alias("success"), pct.alias("success_percent"),
    )


def assert_suite(suite: str, results: DataFrame) -> None:
    """Raise ``DataQualityError`` when any check failed, with their number and a few of them."""
    failing = results.filter(~F.col("success"))
    count = failing.count()
    if count:
        raise DataQualityError(suite, [tuple(r) for r in failing.limit(20).collect()], count)


def duplicate_samples(table: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The ``n`` most repeated keys of a table (count > 1), for a failing uniqueness
    check: most repeated first, then by key."""
    counts = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return counts.orderBy(F.col("n").desc(), *keys).limit(n)
