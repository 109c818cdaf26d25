"""Quality suites, alert matching and request-driven search on small built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import ts
from riskloom.plans import assets as A
from riskloom.plans import quality as Q
from riskloom.plans import serving as S


def test_release_suite_checks(spark):
    df = spark.createDataFrame(
        [("ab", "1.0", None, [], []), ("ab", "1.0", None, [], []), ("ab", "x1", None, [], []), ("a", None, None, [], []),
         ("zz", None, None, [], [])],
        "tool_name string, version string, release_date date, issues array<string>, breaking_changes array<string>",
    )
    res = {(r.tool_name, r.check): (r.success, r.unexpected) for r in Q.release_suite(df).collect()}
    assert res[("ab", "exists:issues")] == (True, 0)
    assert res[("ab", "regex:version")] == (False, 1)
    assert res[("ab", "unique:tool_name,version")] == (False, 2)
    assert res[("a", "length:tool_name")] == (False, 1)
    assert res[("a", "not_null:version")] == (False, 1)
    assert res[("zz", "regex:version")] == (False, 0)  # no non-null value to check
    assert res[("ab", "row_count")] == (True, 0)
    with pytest.raises(Q.DataQualityError):
        Q.assert_suite("releases", Q.release_suite(df))
    summary = {(r.suite, r.tool_name): (r.total, r.passed, r.success_percent) for r in Q.summary({"releases": Q.release_suite(df)}).collect()}
    total, passed, pct = summary[("releases", "ab")]
    assert pct == round(100 * passed / total + 1e-9, 1)


def test_share_of_rows_that_must_pass(spark):
    rows = [("a", v) for v in ("1", "2", "3", "x", None)] + [("b", "1"), ("b", "x"), ("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "tool_name string, version string")
    checks = [Q.not_null("version", 0.8), Q.regex("version", "^[0-9]+$", False, 0.75)]
    res = {(r.tool_name, r.check.split(":")[0]): (r.success, r.unexpected) for r in Q.run_suite(df, checks).collect()}
    assert res == {
        ("a", "not_null"): (True, 1), ("a", "regex"): (True, 1), ("b", "not_null"): (False, 1), ("b", "regex"): (False, 1),
        ("c", "not_null"): (False, 1), ("c", "regex"): (True, 0),
    }


def test_cve_suite_empty_table_passes(spark):
    empty = spark.createDataFrame([], "cve_id string, tool_name string, affected_versions array<string>, cvss_score double, severity string")
    assert Q.cve_suite(empty).count() == 0
    Q.assert_suite("cves", Q.cve_suite(empty))


def test_alert_matching_vectors(spark):
    # Invented assets and CVEs; the addresses are made up for the test.
    assets = spark.createDataFrame([
        ("spark", "p1", "production", "3.5.0", "owner1@example.com"),
        ("Spark", "p2", "production", "v3.3.0", "owner2@example.com"),
        ("kafka", "p3", "production", "1.18.0", None),
    ], "tool_name string, project_name string, environment string, version_in_use string, owner_email string")
    R = "array<struct<from_version:string,to_version:string,from_inclusive:boolean,to_inclusive:boolean>>"
    cves = spark.createDataFrame([
        ("CVE-1", "spark", "High", 8.5, [("3.5.0", "3.5.0", True, True)], ts(2026, 12, 31, 12)),
        ("CVE-2", "spark", "Medium", 5.0, [(None, "3.3.2", True, True)], ts(2026, 12, 31, 12)),
        ("CVE-3", "kafka", "Low", 2.0, [(None, "1.17.0", True, False)], ts(2026, 12, 31, 12)),
    ], f"cve_id string, tool_name string, severity string, cvss_score double, affected_ranges {R}, published_at timestamp")
    m = {(r.cve_id, r.project_name): r.is_critical for r in A.alert_matches(assets, cves).collect()}
    assert m == {("CVE-1", "p1"): True, ("CVE-2", "p2"): False}
    hist = A.alert_history(A.alert_matches(assets, cves), F.lit(dt.datetime(2027, 1, 1)).cast("timestamp")).collect()
    assert [(h.tool_name, h.cve_ids, h.recipients, h.severity, h.status) for h in hist] == [("spark", "CVE-1", "owner1@example.com", "Critical", "sent")]
    d = A.alert_digest(A.alert_matches(assets, cves)).first()
    assert d.critical_matches == 1


def test_duplicate_samples(spark):
    df = spark.createDataFrame([("a", "1")] * 3 + [("b", "1")] * 2 + [("c", "1")], "tool_name string, version string")
    assert [tuple(r) for r in Q.duplicate_samples(df, ["tool_name", "version"]).collect()] == [("a", "1", 3), ("b", "1", 2)]
