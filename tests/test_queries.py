"""Registered queries on the whole small tables against plain-Python evaluations of
their rules (over the Python statements of silver releases and CVEs)."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import model as M
from helpers import read_rows
from riskloom import queries as q

AS_OF = dt.datetime(2027, 1, 1)
AS_OF_DATE = AS_OF.date()


class World:
    def __init__(self, base):
        self.base = base
        self.releases = M.release_rows(read_rows(base, "release_landing"))
        self.cves = M.cve_rows(read_rows(base, "cve_landing"), read_rows(base, "product_catalog"))
        self.versions = defaultdict(list)
        for (t, v) in self.releases:
            self.versions[t].append(v)
        for t in self.versions:
            self.versions[t] = M.sort_versions(self.versions[t])
        self.eol = {}
        for r in read_rows(base, "eol_entries"):
            self.eol[r["tool_name"]] = (self._date(r["eol_date"]), self._date(r["eos_date"]))

    @staticmethod
    def _date(s):
        if not s or len(s) != 10:
            return None
        try:
            return dt.date.fromisoformat(s)
        except ValueError:
            return None

    def latest(self):
        out = {}
        for t, vs in self.versions.items():
            lv, pv = vs[-1], (vs[-2] if len(vs) > 1 else None)
            a, b = M.core(lv), M.core(pv) if pv else None
            risk = "Unknown" if b is None else "High" if a[0] > b[0] else "Medium" if a[1] > b[1] else "Low" if a[2] > b[2] else "Unknown"
            out[t] = (lv, pv, risk)
        return out

    def gold(self):
        out = {}
        for t, (lv, pv, risk) in self.latest().items():
            crit = high = 0
            fixes_latest = False
            for (cid, tool), c in self.cves.items():
                if tool != t:
                    continue
                f = c["fixed_in_version"]
                if f == lv:
                    fixes_latest = True
                if f is None or f == "" or M.version_key(f) > M.version_key(lv):
                    crit += c["severity"] == "Critical"
                    high += c["severity"] == "High"
            eol, eos = self.eol.get(t, (None, None))
            out[t] = dict(latest_version=lv, previous_version=pv, risk_level="CRITICAL" if fixes_latest else risk,
                          eol_date=eol, eos_date=eos, total_cve_critical=crit, total_cve_high=high)
        return out


@pytest.fixture(scope="module", params=["smoke", "odd"])
def world(request, smoke_dir, data_root):
    import os

    if request.param == "smoke":
        return World(smoke_dir)
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    return World(odd)


def lifecycle(eol):
    if eol is None:
        return "Active"
    if eol < AS_OF_DATE:
        return "EOL"
    if eol < AS_OF_DATE + dt.timedelta(days=90):
        return "Maintenance"
    return "Active"


def cve_risk(c, h):
    return "critical" if c > 0 else "high" if h > 3 else "medium" if h > 0 else "low"


def test_latest_and_gold(spark, world):
    got = {r.tool_name: r.asDict() for r in q.gold_tool_summary(spark, world.base).collect()}
    exp = world.gold()
    assert got.keys() == exp.keys()
    for t, e in exp.items():
        for k, v in e.items():
            assert got[t][k] == v, (t, k)
    lat = {r.tool_name: (r.latest_version, r.previous_version, r.upgrade_risk) for r in q.latest_versions(spark, world.base).collect()}
    assert lat == world.latest()


def test_catalog_and_matrix(spark, world):
    gold = world.gold()
    order = sorted(gold, key=lambda t: (["critical", "high", "medium", "low"].index(cve_risk(gold[t]["total_cve_critical"], gold[t]["total_cve_high"])), t))
    got = {r.tool_name: r for r in q.tool_catalog(spark, world.base).collect()}
    for i, t in enumerate(order, 1):
        assert got[t].position == i and got[t].page == (i - 1) // 20 + 1
        assert got[t].lifecycle_status == lifecycle(gold[t]["eol_date"])
    order = sorted(gold, key=lambda t: (-gold[t]["total_cve_critical"], -gold[t]["total_cve_high"], t))
    got = {r.tool_name: r.position for r in q.risk_matrix(spark, world.base).collect()}
    assert got == {t: i for i, t in enumerate(order, 1)}
    c = q.compliance_score(spark, world.base).first()
    bad = sum(1 for g in gold.values() if g["total_cve_critical"] >= 1)
    assert (c.tools, c.bad) == (len(gold), bad)
    if gold:
        assert c.score == int(100 * (len(gold) - bad) / len(gold) + 0.5)


def test_cve_reports(spark, world):
    rows = list(world.cves.values())
    s = q.cve_stats(spark, world.base).first()
    assert s.total == len(rows)
    assert s.critical == sum(r["severity"] == "Critical" for r in rows)
    per_tool = Counter(r["tool_name"] for r in rows)
    if per_tool:
        assert s.most_affected_tool == min(per_tool, key=lambda t: (-per_tool[t], t))
    lo7 = AS_OF - dt.timedelta(days=7)
    pub = [r["published_at"].replace(tzinfo=None) if r["published_at"] else None for r in rows]
    assert s.new_7d == sum(1 for p in pub if p and lo7 <= p < AS_OF)
    got = {(r.tool_name, r.severity_group): r.n for r in q.cve_severity_counts(spark, world.base).collect()}
    exp = Counter((r["tool_name"], r["severity"] if r["severity"] in ("Critical", "High", "Medium", "Low") else "Low") for r in rows)
    assert got == dict(exp)
    bull = [(r.position, r.cve_id, r.tool_name) for r in q.cve_bulletins(spark, world.base).collect()]
    assert sorted(p for p, _, _ in bull) == list(range(1, len(rows) + 1))


def test_version_list(spark, world):
    got = {(r.tool_name, r.version): (r.cve_count, r.predecessor) for r in q.version_list(spark, world.base).collect()}
    for t, vs in world.versions.items():
        for i, v in enumerate(vs):
            n = sum(1 for (cid, tool), c in world.cves.items() if tool == t and M.affects(c["affected_ranges"], v))
            assert got[(t, v)] == (n, vs[i - 1] if i else "0.0.0"), (t, v)


def _requests(base, kind):
    out = []
    for r in read_rows(base, "api_requests"):
        if r["kind"] != kind:
            continue
        tool = (r["tool_name"] or "").strip().lower() if r["tool_name"] is not None else None
        f, t = M.normalize(r["from_version"])[0], M.normalize(r["to_version"])[0]
        out.append((r["request_id"], tool, f, t))
    return out


def test_eol_queries(spark, world):
    eol = {t: e for t, (e, _) in world.eol.items() if e is not None}
    st = {r.tool_name: (r.days_remaining, r.lifecycle_status, r.position) for r in q.eol_status(spark, world.base).collect()}
    order = sorted(eol, key=lambda t: (eol[t], t))
    assert st == {t: ((eol[t] - AS_OF_DATE).days, lifecycle(eol[t]), i) for i, t in enumerate(order, 1)}
    win = {r.tool_name: (r.days, r.approaching) for r in q.eol_window(spark, world.base).collect()}
    assert win == {t: ((e - AS_OF_DATE).days, 0 < (e - AS_OF_DATE).days <= 90) for t, e in eol.items() if abs((e - AS_OF_DATE).days) <= 180}
    prog = {r.tool_name: (round(r.progress, 9), r.days_left) for r in q.eol_progress(spark, world.base).collect()}
    exp = {}
    for t, e in eol.items():
        p = 100 * ((AS_OF_DATE - (e - dt.timedelta(days=180))).days) / 180
        exp[t] = (round(min(max(p, 0.0), 100.0), 9), max(0, (e - AS_OF_DATE).days))
    assert prog == exp


CONFIG_PATTERNS = [
    ("changed_default", r"The default value of `?([^`\s]+)`? has changed from `?([^`\s]+)`? to `?([^`\s]+)`?"),
    ("new_param", r"New configuration:\s*`?([^`\s]+)`?\s*\(default:\s*`?([^`\s\)]+)`?\)"),
    ("deprecated", r"Deprecated:\s*`?([^`\s]+)`?\s*will be removed"),
]


def test_stream_critical_alerts(spark, world):
    import json as _json

    catalog = read_rows(world.base, "product_catalog")
    best = {}
    for r in read_rows(world.base, "cve_landing"):
        if not M.is_object(r["raw_json"]):
            continue
        d = _json.loads(r["raw_json"])
        cid = (d.get("cveMetadata") or {}).get("cveId")
        if not cid:
            continue
        flat = M.flatten(cid, r, d)
        if flat["severity"] not in ("Critical", "High"):
            continue
        for _, tool, _, _ in M.product_matches(cid, d, catalog):
            score = flat["cvss_score"]
            order = (r["crawled_at"], -score if score is not None else float("inf"))
            if (cid, tool) not in best or order < best[(cid, tool)][0]:
                best[(cid, tool)] = (order, (r["crawled_at"], flat["severity"], score))
    got = {(r.cve_id, r.tool_name): (r.first_crawled_at, r.severity, r.cvss_score) for r in q.stream_critical_alerts(spark, world.base).collect()}
    assert got == {k: v for k, (_, v) in best.items()}


def test_stack_matrix(spark, world):
    from riskloom.plans.serving import stack_matrix

    compared = q.stack_comparator(spark, world.base)
    long = stack_matrix(compared)
    assert long.count() == compared.count() * 9


def _breaking(world):
    out = {}
    for (t, v), r in world.releases.items():
        items = M.section_items(r["body"], M.BREAKING)
        if items:
            out[(t, v)] = (r["release_date"], len(items))
    return out


def test_breaking_recent_and_detail(spark, world):
    br = _breaking(world)

    def order_key(k):
        date = br[k][0]
        return (date is None, -(date.toordinal()) if date else 0, k[0])

    ranked = sorted(br, key=lambda k: (order_key(k), ))
    # version order descending inside equal (date, tool)
    newest = sorted(br, key=lambda k: (M.version_key(k[1]), k[1]), reverse=True)
    ranked = sorted(newest, key=order_key)
    g = {k: i for i, k in enumerate(ranked, 1)}
    per_tool = defaultdict(list)
    for k in ranked:
        per_tool[k[0]].append(k)
    trank = {k: i for lst in per_tool.values() for i, k in enumerate(lst, 1)}
    exp = {k: (br[k][1], g[k], trank[k]) for k in ranked if g[k] <= 20 or trank[k] <= 5}
    got = {(r.tool_name, r.version): (r.n_breaking, r.global_rank, r.tool_rank) for r in q.breaking_recent(spark, world.base).collect()}
    assert got == exp
    detail = {r.tool_name: list(r.recent_breaking) for r in q.tool_detail(spark, world.base).collect()}
    for t, lst in per_tool.items():
        assert detail[t] == [v for _, v in lst[:5]], t


def test_changes_by_category(spark, world):
    exp = defaultdict(lambda: [0, 0])
    for (t, v), r in world.releases.items():
        for item in M.section_items(r["body"], M.BREAKING):
            cat, impact, action = M.classify(item)
            exp[(t, cat)][0] += 1
            exp[(t, cat)][1] += int(action)
    got = {(r.tool_name, r.category): [r.n, r.n_action] for r in q.changes_by_category(spark, world.base).collect()}
    assert got == dict(exp)


def test_universal_search(spark, world):
    import re as _re

    def sanitize(s):
        return _re.sub("[%;]", "", s).replace("_", " ").strip() if s is not None else ""

    gold = world.gold()
    got = defaultdict(list)
    for r in q.universal_search(spark, world.base).collect():
        got[(r.request_id, r.section)].append((r.position, r.item))
    for r in read_rows(world.base, "api_requests"):
        if r["kind"] != "search":
            continue
        term = sanitize(r["query_text"])
        if not term:
            assert not any(k[0] == r["request_id"] for k in got)
            continue
        cves = sorted(((c["cvss_score"] is None, -(c["cvss_score"] or 0), cid, tool) for (cid, tool), c in world.cves.items()
                       if term in cid or term in (c["description"] or "")))[:5]
        tools = sorted(t for t in gold if term in t)[:5]
        assert [i for _, i in sorted(got.get((r["request_id"], "cve"), []))] == [c[2] for c in cves]
        assert [i for _, i in sorted(got.get((r["request_id"], "tool"), []))] == tools


def test_asset_exposure_and_alerts(spark, world):
    assets = [r.asDict() for r in q.asset_inventory_sync(spark, world.base).collect()]
    versions = defaultdict(list)
    for (t, v) in world.releases:
        versions[t].append(v)
    affected = defaultdict(set)
    for (cid, tool), c in world.cves.items():
        for v in versions.get(tool, []):
            if M.affects(c["affected_ranges"], v):
                affected[(tool, v)].add(cid)
    got = {(r.tool_name, r.project_name, r.environment): (r.n_critical, r.n_high) for r in q.asset_risk_overview(spark, world.base).collect()}
    for a in assets:
        ids = affected.get((a["tool_name"], a["version_in_use"]), set())
        sev = [world.cves[(cid, a["tool_name"])]["severity"] for cid in ids]
        assert got[(a["tool_name"], a["project_name"], a["environment"])] == (sev.count("Critical"), sev.count("High"))
    matches = {(r.cve_id, r.tool_name, r.project_name, r.environment) for r in q.alert_matches(spark, world.base).collect()}
    exp = set()
    for a in assets:
        for (cid, tool), c in world.cves.items():
            if tool.lower() == a["tool_name"].lower() and M.affects(c["affected_ranges"], a["version_in_use"]):
                exp.add((cid, a["tool_name"], a["project_name"], a["environment"]))
    assert matches == exp


def test_persisted_lake_gives_the_same_reports(spark, smoke_dir):
    from riskloom.lake import Lake
    from riskloom.plans import serving as S

    plain = Lake(spark, smoke_dir)
    cached = Lake(spark, smoke_dir).persist_core()
    try:
        for build in (lambda lk: lk.gold, lambda lk: S.version_list(lk.release_build.sectioned, lk.ranked_versions, lk.cve_build.rows)):
            assert sorted(map(tuple, build(plain).collect()), key=repr) == sorted(map(tuple, build(cached).collect()), key=repr)
    finally:
        cached.unpersist_core()


def test_eol_impacted_tools(spark, world):
    gold = world.gold()
    edges = defaultdict(set)
    for r in q.dependency_edges(spark, world.base).collect():
        edges[r.target_tool].add(r.source_tool)
    depth = {t: 0 for t, g in gold.items() if g["eol_date"] is not None and g["eol_date"] < AS_OF_DATE}
    frontier = list(depth)
    d = 0
    while frontier:
        d += 1
        nxt = []
        for t in frontier:
            for s in edges.get(t, ()):
                if s not in depth:
                    depth[s] = d
                    nxt.append(s)
        frontier = nxt
    got = {r.tool_name: r.depth for r in q.eol_impacted_tools(spark, world.base).collect()}
    assert got == depth
