"""CVE landing → silver: built documents with odd shapes and whole small tables
against the plain-Python statement of the rules."""

import json
import time

import pytest
from pyspark.sql import functions as F

import model as M
from helpers import frame, read_rows, ts
from riskloom.operators.search import substring_matches
from riskloom.plans import cves as V
from riskloom.plans.releases import ReleaseBuild, semver_ranked

# Invented products and advisories.
CATALOG = [
    {"product_id": "kestrel-db", "vendor": "V", "name": "Kestrel DB", "aliases": ["kestrel", "Kestrel DB"], "cpe_patterns": []},
    {"product_id": "ember-cache", "vendor": "V", "name": "Ember Cache", "aliases": ["ember", "EMBER Cache", ""], "cpe_patterns": []},
    {"product_id": "plain", "vendor": "V", "name": "Plain", "aliases": None, "cpe_patterns": None},
]


def doc(cid, metrics=None, adp=None, desc=None, affected=None, published="2026-12-31T12:00:00Z"):
    return {
        "cveMetadata": {"cveId": cid, "datePublished": published, "dateUpdated": None},
        "containers": {"cna": {"metrics": metrics or [], "descriptions": desc or [],
                               "affected": affected or [], "problemTypes": [{"descriptions": [{"cweId": "CWE-1"}, {}]}],
                               "references": [{"url": "https://a.example.org/1"}]},
                       "adp": adp or []},
    }


DOCS = [
    # score only in an ADP container, bare version, lessThanOrEqual, unaffected and n/a
    doc("CVE-2026-0001", metrics=[{"other": {"x": 1}}], adp=[{"metrics": [{"cvssV3_1": {"baseScore": 9.8, "baseSeverity": "CRITICAL"}}]}],
        desc=[{"lang": "es", "value": "hola"}, {"lang": "en", "value": "Overflow in KESTREL before 2.0"}],
        affected=[{"vendor": "x", "product": "Kestrel", "versions": [
            {"version": "1.0.0", "status": "affected", "lessThan": "1.2.0"},
            {"version": "1.5.0", "status": "affected"},
            {"version": "n/a", "status": "affected", "lessThanOrEqual": "0.9.0"},
            {"version": "2.0.0", "status": "unaffected", "lessThan": "3.0.0"},
            {"version": "1.8.0", "lessThan": "2.0.0-rc.1"}]}]),
    # score 0.0 counts, missing severity gives Low, product unknown but alias in the text
    doc("CVE-2026-0002", metrics=[{"cvssV2": {"baseScore": 0.0}}, {"cvssV3_1": {"baseScore": 5.0, "baseSeverity": "MEDIUM"}}],
        desc=[{"lang": "en", "value": "issue in ember and embers"}],
        affected=[{"vendor": "y", "product": "n/a", "versions": [{"version": "unspecified", "status": "affected", "lessThan": "4.0.0"}]},
                  {"vendor": "y", "product": "KESTREL-DB", "versions": [{"version": "0", "lessThan": "1.1.0"}]}]),
    # no metric at all, lower-case severity elsewhere
    doc("CVE-2026-0003", desc=[{"lang": "en", "value": "x" * 5000}],
        affected=[{"product": "ember cache", "versions": [{"version": "n/a", "status": "affected"}]}]),
]


def landing():
    rows = [{"cve_id": d["cveMetadata"]["cveId"], "raw_json": json.dumps(d), "crawled_at": ts(2026, 12, 31, 13), "processed": True} for d in DOCS]
    # a re-crawl with a changed score wins; an older one loses; malformed and id-less rows are skipped
    newer = json.loads(rows[1]["raw_json"])
    newer["containers"]["cna"]["metrics"] = [{"cvssV3_0": {"baseScore": 7.5, "baseSeverity": "high"}}]
    rows.append({"cve_id": "CVE-2026-0002", "raw_json": json.dumps(newer), "crawled_at": ts(2027, 1, 1), "processed": False})
    rows.append({"cve_id": "CVE-2026-0003", "raw_json": '{"cveMetadata": {"cveId": "CVE-2026-0003"', "crawled_at": ts(2027, 1, 2), "processed": False})
    rows.append({"cve_id": "bad id", "raw_json": json.dumps({"cveMetadata": {}}), "crawled_at": ts(2027, 1, 2), "processed": False})
    return rows


@pytest.fixture(scope="module")
def build(spark):
    return V.CveBuild(frame(spark, "cve_landing", landing()), frame(spark, "product_catalog", CATALOG))


def test_flatten(build):
    got = {r.cve_id: r for r in build.flat.collect()}
    assert set(got) == {"CVE-2026-0001", "CVE-2026-0002", "CVE-2026-0003"}
    assert (got["CVE-2026-0001"].cvss_score, got["CVE-2026-0001"].severity) == (9.8, "Critical")
    assert (got["CVE-2026-0002"].cvss_score, got["CVE-2026-0002"].severity) == (7.5, "High")
    assert (got["CVE-2026-0003"].cvss_score, got["CVE-2026-0003"].severity) == (None, "Low")
    assert len(got["CVE-2026-0003"].description) == 4000
    assert got["CVE-2026-0001"].description == "Overflow in KESTREL before 2.0"
    assert got["CVE-2026-0001"].cwe == ["CWE-1"]


def test_rows_match_rules(build):
    exp = M.cve_rows(landing(), CATALOG)
    got = {(r.cve_id, r.tool_name): r.asDict(recursive=True) for r in build.rows.collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        assert got[k]["affected_ranges"] == e["affected_ranges"], k
        assert got[k]["fixed_in_version"] == e["fixed_in_version"], k
    assert got[("CVE-2026-0001", "kestrel-db")]["fixed_in_version"] == "2.0.0-rc.1"
    rules = {(r.cve_id, r.tool_name, r.entry_index): r.rule for r in build.matches.collect()}
    assert rules[("CVE-2026-0002", "ember-cache", 0)] == "description"
    assert rules[("CVE-2026-0002", "kestrel-db", 1)] == "product"


def test_affected_versions_range_join(spark, build):
    versions = ["0.5.0", "1.0.0", "1.1.0", "1.1.9", "1.2.0", "1.5", "1.5.0", "1.9.0", "2.0.0-beta", "2.0.0-rc.1", "2.0.0", "v1.0.0"]
    ranked = semver_ranked(spark.createDataFrame([("kestrel-db", v) for v in versions] + [("ember-cache", "1.0.0")], "tool_name string, version string"))
    got = {(r.cve_id, r.tool_name, r.version) for r in V.affected_release_versions(build.rows, ranked).collect()}
    exp = set()
    for (cid, tool), e in M.cve_rows(landing(), CATALOG).items():
        for v in (versions if tool == "kestrel-db" else ["1.0.0"]):
            if M.affects(e["affected_ranges"], v):
                exp.add((cid, tool, v))
    assert got == exp


def test_score_merge(spark, build):
    responses = spark.createDataFrame([
        ("CVE-2026-0003", json.dumps({"vulnerabilities": [{"cve": {"metrics": {"cvssMetricV2": [{"cvssData": {"baseScore": 4.3}, "baseSeverity": "MEDIUM"}]}}}]}), ts(2026, 1, 1)),
        ("CVE-2026-0001", json.dumps({"vulnerabilities": []}), ts(2026, 1, 1)),
        ("CVE-2099-0001", json.dumps({"vulnerabilities": [{"cve": {"metrics": {"cvssMetricV31": [{"cvssData": {"baseScore": 1.0}}]}}}]}), ts(2026, 1, 1)),
    ], "cve_id string, response_json string, fetched_at timestamp")
    got = {(r.cve_id, r.tool_name): (r.cvss_score, r.severity) for r in V.enrich_scores(build.rows, responses).collect()}
    assert got[("CVE-2026-0003", "ember-cache")] == (4.3, "Medium")
    assert got[("CVE-2026-0001", "kestrel-db")] == (9.8, "Critical")
    assert len(got) == build.rows.count()


def test_substring_strategies_agree(spark):
    terms = spark.createDataFrame([(t,) for t in ["em", "ember", "x", "Overflow", "é", "none"]], "term string")
    texts = spark.createDataFrame([(1, "ember and embers"), (2, "Overflow é"), (3, "x"), (4, None)], "id int, text string")
    broadcast = {tuple(r) for r in substring_matches(terms, texts, ["id"]).collect()}
    grams = {tuple(r) for r in substring_matches(terms, texts, ["id"], max_pairs=0).collect()}
    brute = {(t, i) for t in ["em", "ember", "x", "Overflow", "é", "none"] for i, s in [(1, "ember and embers"), (2, "Overflow é"), (3, "x")] if t in s}
    assert broadcast == grams == brute


def test_long_texts_are_searched_in_time_that_grows_with_their_length(spark):
    terms = spark.createDataFrame([("needle",), ("tail of it",), ("absent",)], "term string")
    texts = spark.range(40).select("id", F.concat(F.repeat(F.lit("hay "), 25_000), F.lit("needle"), F.repeat(F.lit(" hay"), 15), F.lit("tail of it")).alias("text"))
    begun = time.monotonic()
    found = substring_matches(terms, texts, ["id"], max_pairs=0).groupBy("term").count().collect()
    assert {r["term"]: r["count"] for r in found} == {"needle": 40, "tail of it": 40}
    assert time.monotonic() - begun < 60


def _compare_tables(spark, base):
    land = read_rows(base, "cve_landing")
    cat = read_rows(base, "product_catalog")
    build = V.CveBuild(spark.read.parquet(f"{base}/cve_landing.parquet"), spark.read.parquet(f"{base}/product_catalog.parquet"))
    exp = M.cve_rows(land, cat)
    got = {(r.cve_id, r.tool_name): r.asDict(recursive=True) for r in build.rows.collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        for c in ("severity", "cvss_score", "description", "affected_ranges", "fixed_in_version"):
            assert got[k][c] == e[c], (k, c)
    releases = ReleaseBuild(spark.read.parquet(f"{base}/release_landing.parquet"))
    affected = {tuple(r) for r in V.affected_release_versions(build.rows, semver_ranked(releases.rows)).collect()}
    versions = {}
    for (t, v) in M.release_rows(read_rows(base, "release_landing")):
        versions.setdefault(t, []).append(v)
    brute = {(cid, tool, v) for (cid, tool), e in exp.items() for v in versions.get(tool, []) if M.affects(e["affected_ranges"], v)}
    assert affected == brute


def test_whole_smoke_tables(spark, smoke_dir):
    _compare_tables(spark, smoke_dir)


def test_whole_odd_tables(spark, odd_dir):
    _compare_tables(spark, odd_dir)
