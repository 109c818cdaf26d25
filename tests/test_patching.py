"""Patch plans, fix times and the risk history against plain loops over the silver tables."""

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

import model as M
from helpers import frame, release
from riskloom import queries as q
from riskloom.operators.version_sweeps import covered_counts, earliest_from
from riskloom.plans.history import risk_history
from riskloom.plans.patching import asset_patch_plan, cve_fix_times
from riskloom.plans.releases import ReleaseBuild
from pyspark.sql import functions as F
from test_queries import cve_risk, world

RANGES = "array<struct<from_version:string,to_version:string,from_inclusive:boolean,to_inclusive:boolean>>"


def test_covered_counts(spark):
    ends = ["1.0", "1.0.0", "1.2-rc.1", "1.2", "1.5", "2.0", None]
    owners = [("t", [(a, b, i, j)], "x") for a in ends for b in ends for i in (True, False) for j in (True, False)]
    owners += [("t", [("1.0", "1.5", True, False), ("1.2", "2.0", True, True), (None, "1.0", True, True), ("1.2", "1.2", True, True)], "y"), ("t", [], "y"), ("t", None, "y"), ("u", [(None, None, True, True)], "y")]
    points = [(t, v) for t in "tuv" for v in ("0.9", "1.0", "1.0.0", "1.1", "1.2-rc.1", "1.2", "1.5.0", "1.9", "2.0", "3.0")]
    got = covered_counts(
        spark.createDataFrame(owners, f"tool string, ranges {RANGES}, kind string"), spark.createDataFrame(points * 2, "tool string, version string"),
        {"every": F.lit(True), "y": F.col("kind") == "y"},
    ).collect()

    def covers(ranges, v):
        at = M.version_key(v)
        return any(
            (a is None or M.version_key(a) < at or (i and M.version_key(a) == at)) and (b is None or at < M.version_key(b) or (j and M.version_key(b) == at))
            for a, b, i, j in ranges or []
        )

    want = {(t, v): (sum(covers(r, v) for o, r, _ in owners if o == t), sum(covers(r, v) for o, r, k in owners if o == t and k == "y")) for t, v in points}
    assert {(r.tool, r.version): (r.every, r.y) for r in got} == want and len(got) == len(points)


def test_version_keys_of_ranges_are_computed_once(spark):
    """Only the projection that makes the spans parses versions, not the operators that read them."""
    owners = spark.createDataFrame([("t", [("1.0", "1.5", True, False)])], f"tool string, ranges {RANGES}")
    counts = covered_counts(owners, spark.createDataFrame([("t", "1.1")], "tool string, version string"), {"n": F.lit(True)})
    plan = counts._jdf.queryExecution().optimizedPlan().toString().splitlines()
    parsing = [line.strip(" :+-").split(" ")[0] for line in plan if "from_version" in line and "regexp_extract" in line]
    assert parsing == ["Project"]


def test_earliest_from(spark):
    releases = [("t", "1.0", 5), ("t", "1.1.0", 9), ("t", "2.0", 7), ("t", "3.0", None), ("u", "1.0", 1)]
    asked = [("t", v) for v in ("0.1", "1.0.0", "1.1", "1.1.1", "2.0.0", "2.1")] + [("w", "1.0")]
    got = earliest_from(spark.createDataFrame(asked * 2, "tool string, version string"), spark.createDataFrame(releases, "tool string, version string, day int"), "day")
    assert {(r.tool, r.version): r.day for r in got.collect()} == dict(zip(asked, [5, 5, 7, 7, 7, None, None], strict=True))


def serious_at(world, tool, version):
    return sum(c["severity"] in ("Critical", "High") and M.affects(c["affected_ranges"], version) for (_, t), c in world.cves.items() if t == tool)


def test_patch_plan(spark, world):
    breaking = {(r.tool_name, r.version): len(r.breaking_changes) for r in q.breaking_sections(spark, world.base).collect()}
    exposed = {}
    counts = {}
    for a in q.asset_inventory_sync(spark, world.base).collect():
        tool, used = a.tool_name, a.version_in_use
        for v in [used, *world.versions[tool]]:
            if (tool, v) not in counts:
                counts[tool, v] = serious_at(world, tool, v)
        if not counts[tool, used]:
            continue
        newer = [v for v in world.versions[tool] if M.version_key(v) > M.version_key(used)]
        target = next((v for v in newer if M.version_key(v)[3] and not counts[tool, v]), None)
        n = sum(breaking[tool, v] for v in newer[: newer.index(target) + 1]) if target else None
        effort = None if n is None else "High" if n > 5 else "Medium" if n > 2 else "Low"
        exposed[tool, a.project_name, a.environment] = (used, a.owner_email, counts[tool, used], target, n, effort)
    got = q.asset_patch_plan(spark, world.base).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == exposed and len(got) == len(exposed)


def test_patch_plan_choices(spark):
    """Equal versions, pre-releases and a release without a clean successor."""
    notes = "## Breaking Changes\n" + "- changed\n" * 3
    tags = ["1.0", "1.0.0", "1.1-rc.1", "1.1", "1.2-rc.1", "1.2", "1.2.0", "2.0"]
    build = ReleaseBuild(frame(spark, "release_landing", [release("t", {"tag_name": t, "body": notes}) for t in tags]))
    cves = spark.createDataFrame([
        ("a", "t", "Critical", [(None, "1.1", True, True)]), ("b", "t", "High", [("1.0", "1.0", True, True), ("0.9", "1.0.5", True, False)]),
        ("c", "t", "Medium", [(None, None, True, True)]), ("d", "t", "High", [("2.0", None, True, True)]),
    ], f"cve_id string, tool_name string, severity string, affected_ranges {RANGES}")
    assets = spark.createDataFrame([("t", v, "e", v, None) for v in ("v1.0", "1.1", "1.2", "2.0")], "tool_name string, project_name string, environment string, version_in_use string, owner_email string")
    got = {r.project_name: (r.n_serious, r.target_version, r.n_breaking, r.effort) for r in asset_patch_plan(assets, cves, build.sectioned).collect()}
    assert got == {"v1.0": (2, "1.2", 12, "High"), "1.1": (1, "1.2", 6, "High"), "2.0": (1, None, None, None)}


def fix_date(world, tool, cve):
    if not cve["fixed_in_version"]:
        return None
    fix = M.version_key(cve["fixed_in_version"])
    return min((d for v in world.versions[tool] if M.version_key(v) >= fix and (d := world.releases[tool, v]["release_date"])), default=None)


def test_fix_times(spark, world):
    days, left = defaultdict(list), Counter()
    for (_, tool), c in world.cves.items():
        if c["published_at"]:
            fixed = fix_date(world, tool, c)
            left[tool] += fixed is None
            days[tool] += [] if fixed is None else [(fixed - c["published_at"].date()).days]
    got = {r.tool_name: tuple(r)[1:] for r in q.cve_fix_times(spark, world.base).collect()}
    assert got == {t: (len(d), left[t], float(statistics.median(d)) if d else None, max(d, default=None)) for t, d in days.items()}


def test_risk_history(spark, world):
    want = {}
    for tool, versions in world.versions.items():
        cves = [c for (_, t), c in world.cves.items() if t == tool and c["published_at"]]
        for i in range(60):
            month, after = dt.date(2022 + i // 12, i % 12 + 1, 1), dt.date(2022 + (i + 1) // 12, (i + 1) % 12 + 1, 1)
            out = [v for v in versions if (d := world.releases[tool, v]["release_date"]) and d < after]
            if out:
                latest = M.version_key(out[-1])
                there = Counter(c["severity"] for c in cves if c["published_at"].date() < after and (not c["fixed_in_version"] or M.version_key(c["fixed_in_version"]) > latest))
                want[tool, month] = (out[-1], there["Critical"], there["High"], cve_risk(there["Critical"], there["High"]))
    got = q.risk_history(spark, world.base).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("report", [cve_fix_times, lambda c, r: risk_history(c, r, dt.date(2024, 1, 1), dt.date(2024, 3, 1))])
def test_nothing_known(spark, report):
    cves = spark.createDataFrame([], "tool_name string, severity string, published_at timestamp, fixed_in_version string")
    releases = spark.createDataFrame([], "tool_name string, version string, release_date date")
    assert report(cves, releases).count() == 0
