"""Release landing → silver: built odd rows and whole small tables against the
plain-Python statement of the rules."""

import datetime as dt

import pytest

import model as M
from helpers import frame, read_rows, release
from riskloom.plans import releases as R

# Invented release notes exercising nested headings, numbered items above 9, paragraph
# continuation, CRLF line ends and config sentences.
NOTES = "\r\n".join([
    "# tool 2.0.0",
    "intro",
    "## Breaking Changes",
    "lead-in paragraph is ignored",
    "- Removed the legacy API",
    "  continued on the next line",
    "### Details",
    "* Requires Java 17",
    "10. Default value changed to strict",
    "## Deprecations",
    "+ `old.flag` is deprecated",
    "## Other",
    "- not an item of any section",
    "#### API changes",
    "1. Method foo() now returns bar",
    "The default value of `net.timeout` has changed from `30s` to `60s`.",
    "New configuration: security.level (default: high)",
    "Deprecated: `auth.mode` will be removed",
])


def landing_rows():
    rows = [
        release("alpha", {"tag_name": "v2.0.0", "body": NOTES, "published_at": "2025-03-01T10:00:00Z",
                          "html_url": "https://example.org/alpha/2.0.0",
                          "releases": [{"tag_name": "1.9.0", "body": "## API Changes\n- old", "published_at": "2025-01-01T23:30:00-02:00"},
                                       {"tag_name": "", "body": None, "published_at": None},
                                       {"tag_name": "nightly-5", "body": "x", "published_at": "junk"}]}),
        # the same key crawled later with a shorter body, and 'v' prefixed duplicate keys
        release("alpha", {"tag_name": "2.0.0", "body": "short", "published_at": ""}, crawled=(2025, 2, 1)),
        release("alpha", {"tag_name": "  v", "body": "x"}, crawled=(2025, 2, 2)),
        release("alpha", {"tag_name": "release-3.0.0", "body": "x"}, crawled=(2025, 2, 3)),
        release("alpha", {"tag_name": "1.2.3.4", "body": "x"}, crawled=(2025, 2, 4)),
        release("alpha", '{"tag_name": "3.1.0", "body": "truncat', crawled=(2025, 2, 5), version="3.1.0"),
        release("alpha", "[]", crawled=(2025, 2, 6), version="3.2.0"),
        release("alpha", "null", crawled=(2025, 2, 7), version="3.3.0", source_url="https://example.org/x"),
        release("beta", {"tool_name": "beta", "version": "v1.0.0-RC1", "issues": [
            {"id": "B-1", "summary": "add thing", "type": "New Feature", "status": "Done", "url": "https://t.example.org/B-1"},
            {"id": "B-2", "summary": "fix thing", "type": "Bug", "status": "Closed", "url": "https://t.example.org/B-2"},
            {"id": "B-3", "summary": "tidy", "type": "Sub-task", "status": "Open", "url": None}]},
            source_type="jira", source_url="https://t.example.org/beta"),
        release("beta", {"tag_name": "1.0", "body": "- General bullet\n# Fixes\n* fixed one\n-no space\n- ", "published_at": "2025-05-05"},
                source_type="official_docs", crawled=(2024, 1, 1)),
    ]
    # an exact repeated row
    rows.append(dict(rows[-1]))
    return rows


@pytest.fixture(scope="module")
def built(spark):
    return R.ReleaseBuild(frame(spark, "release_landing", landing_rows()))


def test_normalization_matches_rules(built):
    got = sorted(((r.tool_name, r.raw_version, r.version, r.reason) for r in R.version_normalization(built.normalized).collect()), key=repr)
    exp = sorted(((r["tool_name"], o["tag"], *M.normalize(o["tag"])) for r, o in M.release_objects(landing_rows())), key=repr)
    assert got == exp


def test_release_rows_match_rules(built):
    exp = M.release_rows(landing_rows())
    got = {(r.tool_name, r.version): r.asDict() for r in built.rows.collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        for c in ("release_date", "body", "source_url", "source_type", "crawled_at", "n_issues"):
            assert got[k][c] == e[c], (k, c)
    assert got[("alpha", "2.0.0")]["body"] == "short"  # newest crawl wins
    assert got[("alpha", "1.9.0")]["release_date"] == dt.date(2025, 1, 2)  # offset converted to UTC


def test_rejects(built):
    got = sorted((r.tool_name, r.raw_version, r.rejection_reason) for r in built.rejects.collect())
    reasons = [g[2] for g in got]
    assert reasons.count("Malformed JSON") == 3
    assert ("alpha", "  v", "Version is only prefix") in got
    assert ("alpha", "release-3.0.0", "Invalid semver format") in got
    assert ("alpha", "", "Empty version string") in got
    malformed = [r for r in built.rejects.collect() if r.rejection_reason == "Malformed JSON" and r.raw_version == "3.3.0"]
    assert malformed[0].source_url == "https://example.org/x"


def test_sections_classification_and_issues(built):
    rows = {(r.tool_name, r.version): r for r in R.breaking_sections(built.sectioned).collect()}
    body = {k: v["body"] for k, v in M.release_rows(landing_rows()).items()}
    for k, r in rows.items():
        assert r.breaking_changes == M.section_items(body[k], M.BREAKING), k
        assert r.deprecated_apis == M.section_items(body[k], M.DEPRECATED), k
    assert rows[("alpha", "1.9.0")].breaking_changes == ["old"]
    for r in R.classify_changes(built.sectioned).collect():
        assert (r.category, r.impact, r.action_required) == M.classify(r.text)
    issues = [(r.tool_name, r.version, r.position, r.issue_id, r.type, r.title) for r in R.release_issues(built.rows).collect()]
    assert ("beta", "1.0.0-RC1", 0, "B-1", "Feature", "add thing") in issues
    assert ("beta", "1.0.0-RC1", 2, "B-3", "Improvement", "tidy") in issues
    assert ("beta", "1.0", 0, "", "General", "General bullet") in issues
    assert ("beta", "1.0", 1, "", "Fixes", "fixed one") in issues


def test_run_stats(built):
    s = R.run_stats(built.parsed, built.normalized).first().asDict()
    objects = list(M.release_objects(landing_rows()))
    valid = [o for _, o in objects if M.normalize(o["tag"])[1] is None]
    assert s["rows_read"] == len(landing_rows())
    assert s["malformed"] == 3
    assert s["objects"] == len(objects)
    assert s["valid"] == len(valid)
    assert s["rejected"] == len(objects) - len(valid) + 3


def _compare_tables(spark, base):
    land = read_rows(base, "release_landing")
    build = R.ReleaseBuild(spark.read.parquet(f"{base}/release_landing.parquet"))
    exp = M.release_rows(land)
    got = {(r.tool_name, r.version): r.asDict() for r in build.rows.collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        for c in ("release_date", "body", "source_url", "source_type", "crawled_at", "n_issues"):
            assert got[k][c] == e[c], (k, c)
    sections = {(r.tool_name, r.version): (r.breaking_changes, r.deprecated_apis) for r in R.breaking_sections(build.sectioned).collect()}
    for k, e in exp.items():
        assert sections[k] == (M.section_items(e["body"], M.BREAKING), M.section_items(e["body"], M.DEPRECATED)), k
    ranked = {}
    for r in R.semver_ranked(build.rows).collect():
        ranked.setdefault(r.tool_name, []).append((r.rank, r.version))
    for tool, lst in ranked.items():
        assert [v for _, v in sorted(lst)] == M.sort_versions([v for _, v in lst])


def test_whole_smoke_tables(spark, smoke_dir):
    _compare_tables(spark, smoke_dir)


def test_whole_odd_tables(spark, odd_dir):
    _compare_tables(spark, odd_dir)
