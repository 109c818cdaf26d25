"""Results of serving, asset and lifecycle queries against plain loops over the silver tables."""

import datetime as dt
from collections import Counter, defaultdict

import model as M
from helpers import read_rows
from riskloom import queries as q
from test_queries import AS_OF, AS_OF_DATE, _requests, cve_risk, lifecycle, world

LOW = dt.date.min


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def published(c):
    return c["published_at"] and c["published_at"].replace(tzinfo=None)


def by_score(key, c):
    return (c["cvss_score"] is None, -(c["cvss_score"] or 0), key)


def test_landing_json_quarantine(spark, world):
    want = [
        (source, r[key], r["crawled_at"], len(r["raw_json"]))
        for source, name, key in (("release", "release_landing", "tool_name"), ("cve", "cve_landing", "cve_id"))
        for r in read_rows(world.base, name) if not M.is_object(r["raw_json"])
    ]
    assert rows(q.landing_json_quarantine(spark, world.base)) == sorted(want, key=repr)


def test_recent_cves(spark, world):
    def since(delta):
        return [(k, c) for k, c in world.cves.items() if published(c) and AS_OF - delta <= published(c) < AS_OF]

    last_day = since(dt.timedelta(days=1))
    serious = sorted((by_score(k, c), k, c) for k, c in last_day if c["severity"] in ("Critical", "High"))[:20]
    want = [(i + 1, *k, c["severity"], c["cvss_score"], published(c)) for i, (_, k, c) in enumerate(serious)]
    assert rows(q.critical_last_24h(spark, world.base)) == sorted(want, key=repr)
    listed = sorted(since(dt.timedelta(days=30)), key=lambda x: (-(published(x[1]) - dt.datetime(1970, 1, 1)).total_seconds(), by_score(*x)))
    want = [(*k, c["severity"], c["cvss_score"], published(c), c["fixed_in_version"], i + 1) for i, (k, c) in enumerate(listed)]
    assert rows(q.cve_list(spark, world.base)) == sorted(want, key=repr)
    report = {("new_releases", None): sum(r["release_date"] == AS_OF_DATE - dt.timedelta(days=1) for r in world.releases.values())}
    report |= {("new_cves", s): n for s, n in Counter(c["severity"] for _, c in last_day).items()}
    assert {(r.metric, r.severity): r.n for r in q.daily_report(spark, world.base).collect()} == report


def test_version_detail(spark, world):
    want = set()
    for request, tool, version, _ in _requests(world.base, "version_detail"):
        for (cve, t), c in world.cves.items():
            if t == tool and version and M.affects(c["affected_ranges"], version):
                want.add((request, cve, c["severity"], c["cvss_score"], c["fixed_in_version"]))
    got = rows(q.version_detail(spark, world.base))
    assert got == sorted(want, key=repr) and got


def test_missing_tools(spark, world):
    names = {("asset", r["tool_name"]) for r in read_rows(world.base, "asset_export")}
    for r in read_rows(world.base, "api_requests"):
        names |= {("request", t) for t in [r["tool_name"], *(r["tools"] or [])]}
    known = {t.lower() for t in world.versions}
    want = {(source, n.strip(" ").lower()) for source, n in names if n and n.strip(" ")}
    assert rows(q.missing_tools(spark, world.base)) == sorted((x for x in want if x[1] not in known), key=repr)


def test_stack_comparator(spark, world):
    gold = world.gold()
    licenses, java = {}, {(r.tool_name, r.version): r.java_min for r in q.compat_rows(spark, world.base).collect()}
    for r in read_rows(world.base, "license_events"):
        licenses.setdefault(r["tool_name"], []).append(((r["changed_at"] or LOW, M.version_key(r["to_version"])), r["new_license"]))
    counts = defaultdict(Counter)
    for (_, tool), c in world.cves.items():
        counts[tool].update([c["severity"], "any"])
    want = {}
    for r in read_rows(world.base, "api_requests"):
        names = [t.strip(" ") for t in r["tools"] or [] if t and t.strip(" ")]
        if r["kind"] == "stack_compare" and 2 <= len(names) <= 5:
            for t in set(names) & gold.keys():
                g, best = gold[t], max(licenses.get(t, [((LOW,), "Apache 2.0")]), key=lambda x: x[0])[0]
                want[r["request_id"], t] = (
                    g["latest_version"], lifecycle(g["eol_date"]), cve_risk(g["total_cve_critical"], g["total_cve_high"]), g["eol_date"],
                    {name for order, name in licenses.get(t, [(best, "Apache 2.0")]) if order == best}, counts[t]["Critical"], counts[t]["High"], counts[t]["any"], java.get((t, g["latest_version"])),
                )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in q.stack_comparator(spark, world.base).collect()}
    assert got.keys() == want.keys() and want
    for key, row in got.items():  # licences changed on one day to equal versions may tie
        assert row[4] in want[key][4] and row[:4] + row[5:] == want[key][:4] + want[key][5:]


def test_asset_reports(spark, world):
    assets = q.asset_inventory_sync(spark, world.base).collect()
    ends = {t: d for t, (d, _) in world.eol.items() if d}
    timeline = Counter((a.tool_name, a.version_in_use, ends[a.tool_name]) for a in assets if a.tool_name in ends)
    left = lambda d: (d - AS_OF_DATE).days
    want = [(*k, n, left(k[2]), "Immediate" if left(k[2]) < 30 else "Plan" if left(k[2]) < 90 else "Monitor") for k, n in timeline.items()]
    assert rows(q.asset_eol_timeline(spark, world.base)) == sorted(want, key=repr) and want
    exposed = {
        (cve, a.tool_name, a.project_name, a.environment, a.version_in_use, a.owner_email, a.team_name)
        for a in assets if (a.tool_name, a.version_in_use) in world.releases
        for (cve, t), c in world.cves.items() if t == a.tool_name and M.affects(c["affected_ranges"], a.version_in_use)
    }
    assert rows(q.cve_affected_assets(spark, world.base)) == sorted(exposed, key=repr) and exposed
    counts = defaultdict(Counter)
    for cve, tool, *key in exposed:
        counts[tool, key[0], key[1]][world.cves[cve, tool]["severity"]] += 1
    want = []
    for a in assets:
        c, h = (counts[a.tool_name, a.project_name, a.environment][s] for s in ("Critical", "High"))
        days = left(ends[a.tool_name]) if a.tool_name in ends else None
        risk = "HIGH" if c or (days is not None and days <= 0) else "MEDIUM" if h >= 2 or (days is not None and days <= 90) else "LOW"
        want.append((a.tool_name, a.project_name, a.environment, c, h, days, risk))
    assert rows(q.asset_risk_level(spark, world.base)) == sorted(want, key=repr)


def test_compatibility_and_licences(spark, world):
    compat = defaultdict(dict)
    for r in q.compat_rows(spark, world.base).collect():
        compat[r.tool_name][r.version] = r.dependencies
    want = [(t, v, d.name, d.spec) for t, docs in compat.items() for v in M.sort_versions(docs)[-20:] for d in docs[v]]
    assert rows(q.compat_matrix(spark, world.base)) == sorted(want, key=repr) and want
    events = defaultdict(list)
    for r in read_rows(world.base, "license_events"):
        events[r["tool_name"]].append(r)
    want = []
    for tool, own in events.items():
        own.sort(key=lambda r: (r["old_license"], r["new_license"], r["from_version"]))
        own.sort(key=lambda r: (r["changed_at"] or LOW, M.version_key(r["to_version"]), r["to_version"]), reverse=True)
        want += [(tool, i + 1, r["from_version"], r["to_version"], r["old_license"], r["new_license"], r["changed_at"]) for i, r in enumerate(own)]
    assert rows(q.license_history(spark, world.base)) == sorted(want, key=repr)


def test_duplicate_keys(spark, world):
    counts = Counter((r["tool_name"], v) for r, o in M.release_objects(read_rows(world.base, "release_landing")) if (v := M.normalize(o["tag"])[0]))
    most = sorted((-n, *k) for k, n in counts.items() if n > 1)[:5]
    assert rows(q.duplicate_keys_report(spark, world.base)) == [(i + 1, t, v, -n) for i, (n, t, v) in enumerate(most)]
