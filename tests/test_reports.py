"""Feeds, rating revisions, pass ratios, inherited risk, exposures and previews against plain loops."""

import datetime as dt
import email.utils
import xml.etree.ElementTree as ET
from collections import defaultdict

import model as M
from helpers import read_rows
from riskloom import queries as q
from test_queries import world

ATOM = "{http://www.w3.org/2005/Atom}"


def feed_date(text):
    text = (text or "").strip()
    try:
        found = dt.datetime.fromisoformat(text)
    except ValueError:
        try:
            found = email.utils.parsedate_to_datetime(text)
        except ValueError:
            return None
    return found.astimezone(dt.timezone.utc).replace(tzinfo=None) if found.tzinfo else found


def posts_of(document):
    """(title, url, summary, date, tags) of a document's posts, or None if it is no feed."""
    try:
        root = ET.fromstring(document["body_xml"].encode())
    except ET.ParseError:
        return None
    if root.tag not in ("rss", ATOM + "feed"):
        return None
    posts = []
    for e in root.iter("item" if root.tag == "rss" else ATOM + "entry"):
        text = lambda name: "".join(x.itertext()).strip() if (x := e.find(name)) is not None else ""
        if root.tag == "rss":
            url, summary, dates, tags = text("link"), text("description"), [text("pubDate")], [c.text for c in e.findall("category")]
        else:
            url = next((link.get("href") for link in e.findall(ATOM + "link") if link.get("rel") in (None, "alternate")), None)
            summary, dates = text(ATOM + "summary") or text(ATOM + "content"), [text(ATOM + "published"), text(ATOM + "updated")]
            tags = [c.get("term") for c in e.findall(ATOM + "category")]
        date = next((d for d in map(feed_date, dates) if d), document["fetched_at"])
        posts.append((text("title" if root.tag == "rss" else ATOM + "title"), (url or "").strip(), summary, date, list(dict.fromkeys(t.strip() for t in tags if t and t.strip()))))
    return posts


def newest_posts(documents):
    best = {}
    for d in documents:
        for place, (title, url, summary, date, tags) in enumerate(posts_of(d) or []):
            order = (d["fetched_at"], d["tool_name"], d["source_feed"], d["body_xml"], place)
            if url and (url not in best or order >= best[url][0]):
                best[url] = (order, (d["tool_name"], title, date, summary, tags, d["source_feed"]))
    return {url: row for url, (_, row) in best.items()}


def test_cve_revisions(spark, world):
    crawls = defaultdict(dict)
    for r in read_rows(world.base, "cve_landing"):
        for cve, (_, doc) in M.cve_documents([r]).items():
            crawls[cve][r["crawled_at"]] = max(crawls[cve].get(r["crawled_at"], ("",)), (r["raw_json"], doc), key=lambda x: x[0])
    want = []
    for cve, docs in crawls.items():
        found = []
        for at in sorted(docs):
            flat = M.flatten(cve, None, docs[at][1])
            rating = flat["severity"], flat["cvss_score"]
            if not found or found[-1][0] != rating:
                found.append([rating, at, 0])
            found[-1][2] += 1
        ends = [f[1] for f in found[1:]] + [None]
        want += [(cve, i + 1, *rating, at, end, n) for i, ((rating, at, n), end) in enumerate(zip(found, ends, strict=True))]
    assert sorted(map(repr, map(tuple, q.cve_revisions(spark, world.base).collect()))) == sorted(map(repr, want))


def test_dependency_risk(spark, world):
    gold = {r.tool_name: r for r in q.gold_tool_summary(spark, world.base).collect()}
    needs = defaultdict(set)
    for e in q.dependency_edges(spark, world.base).collect():
        needs[e.source_tool].add(e.target_tool)
    want = {}
    for tool in gold:
        seen, todo = set(), list(needs[tool])
        while todo:
            if (t := todo.pop()) not in seen:
                seen.add(t)
                todo += needs[t]
        seen.discard(tool)
        c, h = (sum(gold[t][f"total_cve_{s}"] for t in seen) for s in ("critical", "high"))
        worst = min(seen, key=lambda t: (-gold[t].total_cve_critical, -gold[t].total_cve_high, t)) if c + h else None
        want[tool] = (len(seen), c, h, worst)
    assert {r.tool_name: tuple(r)[1:] for r in q.dependency_risk(spark, world.base).collect()} == want


def test_version_compatibility(spark, world):
    items = {(r.tool_name, r.version): (len(r.breaking_changes), len(r.deprecated_apis)) for r in q.breaking_sections(spark, world.base).collect()}
    compat = {(r.tool_name, r.version): tuple(r)[2:] for r in q.compat_rows(spark, world.base).collect()}
    want = {}
    for r in read_rows(world.base, "api_requests"):
        key = (r["tool_name"] or "").strip(" ").lower(), M.normalize(r["from_version"])[0]
        if r["kind"] == "version_detail" and key in world.releases:
            want[r["request_id"]] = (*key, world.releases[key]["release_date"], *items[key], *compat.get(key, (None, None, None)))
    assert {r.request_id: tuple(r)[1:] for r in q.version_compatibility(spark, world.base).collect()} == want and want
