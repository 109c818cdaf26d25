"""Plain-Python statements of the query rules, used as brute-force expectations.

Each function follows the rule in the simplest way (loops over rows, no Spark) so that
the Spark plans can be compared with it on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

RELEASE_RE = re.compile(r"^\d+\.\d+(\.\d+)?(-[a-zA-Z0-9.]+)?$")


def strip(s):
    return s.strip()


def is_object(raw):
    try:
        return isinstance(json.loads(raw), dict)
    except Exception:
        return False


def normalize(tag):
    if tag is None or tag == "":
        return None, "Empty version string"
    cleaned = tag.strip().lstrip("vV").strip()
    if not cleaned:
        return None, "Version is only prefix"
    if RELEASE_RE.match(cleaned) and "\n" not in cleaned:
        return cleaned, None
    return None, "Invalid semver format"


def release_objects(landing):
    """Yield (row, obj) for release objects of object payloads."""
    for r in landing:
        if not is_object(r["raw_json"]):
            continue
        p = json.loads(r["raw_json"])
        if r["source_type"] == "jira":
            yield r, {"tag": p.get("version"), "nested": False, "body": None, "published_at": None,
                      "html_url": None, "issues": p.get("issues")}
        else:
            yield r, {"tag": p.get("tag_name"), "nested": False, "body": p.get("body"),
                      "published_at": p.get("published_at"), "html_url": p.get("html_url"), "issues": None}
            for e in p.get("releases") or []:
                yield r, {"tag": e.get("tag_name"), "nested": True, "body": e.get("body"),
                          "published_at": e.get("published_at"), "html_url": e.get("html_url"), "issues": None}


def parse_iso(s):
    if not s:
        return None
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def release_rows(landing):
    best = {}
    for r, o in release_objects(landing):
        v, reason = normalize(o["tag"])
        if reason:
            continue
        body = o["body"]

        def nz(x):
            return (x is not None, x if x is not None else "")

        # The stated order, then the remaining fields as a deterministic tie-break.
        order = (r["crawled_at"], not o["nested"], len(body) if body is not None else -1, nz(body),
                 nz(o["published_at"]), nz(o["html_url"]), nz(r["source_url"]), r["source_type"],
                 r["source_type"] == "jira", len(o["issues"] or []))
        key = (r["tool_name"], v)
        if key not in best or order > best[key][0]:
            best[key] = (order, r, o)
    out = {}
    for (tool, v), (_, r, o) in best.items():
        is_jira = r["source_type"] == "jira"
        ts = None if is_jira else parse_iso(o["published_at"])
        out[(tool, v)] = {
            "tool_name": tool, "version": v,
            "release_date": ts.date() if ts else None,
            "body": None if is_jira else o["body"],
            "source_url": (o["html_url"] or None) or (r["source_url"] or None),
            "source_type": r["source_type"], "crawled_at": r["crawled_at"],
            "n_issues": len(o["issues"] or []) if is_jira else 0,
            "issues": o["issues"],
        }
    return out


BREAKING = re.compile(r"breaking\s+changes?|incompatible\s+changes?|migration\s+guide|backwards?\s*incompatible|api\s+changes?", re.I)
DEPRECATED = re.compile(r"deprecated?\s*(apis?|features?|methods?)?|deprecations?", re.I)


HEADING = re.compile(r"(#{1,6})\s+(.*)")
MARKER = re.compile(r"([-*+]|\d+\.) ")


def section_items(body, pattern):
    """Items of all sections whose heading matches: first the line spans of the sections, then their items."""
    lines = [x.removesuffix("\r") for x in (body or "").split("\n")]
    headings = {i: (len(m[1]), m[2]) for i, x in enumerate(lines) if (m := HEADING.fullmatch(x))}
    texts, done = [], 0
    for start, (depth, title) in headings.items():
        if start >= done and pattern.search(title):
            done = next((i for i, (other, _) in headings.items() if i > start and other <= depth), len(lines))
            texts += [lines[i].strip() for i in range(start + 1, done) if i not in headings]
    items = []
    for text in texts:
        if text and text[0] != "#":
            marker = MARKER.match(text)
            if marker or not items:
                items.append([text[marker.end() :].strip() if marker else text])
            else:
                items[-1].append(text)
    return [" ".join(parts) for parts in items]


CATEGORIES = [
    ("REMOVAL", ["removed", "deleted", "dropped", "no longer supported", "deprecated and removed"]),
    ("SECURITY", ["security", "authentication", "authorization", "ssl", "tls", "credential", "permission"]),
    ("API_CHANGE", ["api", "method", "function", "endpoint", "interface", "signature", "parameter", "return type"]),
    ("DEPENDENCY_CHANGE", ["requires", "dependency", "upgrade", "minimum version", "java", "scala", "python"]),
    ("CONFIG_CHANGE", ["configuration", "config", "property", "setting", "default value", "parameter value"]),
    ("BEHAVIOR_CHANGE", ["behavior", "behaviour", "semantic", "no longer", "now returns", "changed to"]),
]


def classify(text):
    t = (text or "").lower()
    cat = "UNCATEGORIZED"
    for name, kws in CATEGORIES:
        if any(k in t for k in kws):
            cat = name
            break
    impact = "High" if cat in ("REMOVAL", "SECURITY") else "Medium" if cat in ("API_CHANGE", "DEPENDENCY_CHANGE") else "Low"
    return cat, impact, impact in ("High", "Medium")


def version_key(v):
    """A version as a tuple that sorts in version order."""
    text = (v or "").strip()
    text, plus, build = (text[1:] if text[:1] in ("v", "V") else text).partition("+")
    numbers, dash, pre = text.partition("-")
    numbers = numbers.split(".")
    word = re.compile(r"[0-9A-Za-z.-]+")
    if len(numbers) > 3 or not all(re.fullmatch("[0-9]+", n) for n in numbers) or (dash and not word.fullmatch(pre)) or (plus and not word.fullmatch(build)):
        return (0, 0, 0, True, ())
    parts = tuple((0, int(p), "") if re.fullmatch("[0-9]+", p) else (1, 0, p) for p in pre.split(".")) if dash else ()
    return (*(int(n) for n in [*numbers, 0, 0][:3]), not dash, parts)


def core(v):
    return version_key(v)[:3]


def sort_versions(vs):
    return sorted(vs, key=lambda v: (version_key(v), v))


def affects(ranges, v):
    at = version_key(v)
    above = lambda r: r["from_version"] is None or version_key(r["from_version"]) <= at
    below = lambda r: r["to_version"] is None or at < version_key(r["to_version"]) or (r["to_inclusive"] and at == version_key(r["to_version"]))
    return any(above(r) and below(r) for r in ranges)


def cve_documents(landing):
    best = {}
    for r in landing:
        if not is_object(r["raw_json"]):
            continue
        d = json.loads(r["raw_json"])
        cid = ((d.get("cveMetadata") or {}).get("cveId"))
        if not cid:
            continue
        order = (r["crawled_at"], r["raw_json"])
        if cid not in best or order > best[cid][0]:
            best[cid] = (order, r, d)
    return {k: (v[1], v[2]) for k, v in best.items()}


def english(d):
    for e in ((d.get("containers") or {}).get("cna") or {}).get("descriptions") or []:
        if e.get("lang") == "en":
            return e.get("value")
    return None


def flatten(cid, r, d):
    cont = d.get("containers") or {}
    cna = cont.get("cna") or {}
    metrics = list(cna.get("metrics") or [])
    for a in cont.get("adp") or []:
        metrics += a.get("metrics") or []
    score, sev = None, None
    for m in metrics:
        key = next((k for k in ("cvssV3_1", "cvssV3_0", "cvssV2", "cvssV4_0") if m.get(k) is not None), None)
        if key and m[key].get("baseScore") is not None:
            score = float(m[key]["baseScore"])
            sev = m[key].get("baseSeverity")
            break
    en = english(d)
    meta = d.get("cveMetadata") or {}
    return {
        "cve_id": cid, "severity": (sev[:1].upper() + sev[1:].lower()) if sev else "Low", "cvss_score": score,
        "description": (en or "")[:4000],
        "cwe": [x.get("cweId") for p in cna.get("problemTypes") or [] for x in p.get("descriptions") or [] if x.get("cweId") is not None],
        "published_at": parse_iso(meta.get("datePublished")),
    }


def product_matches(cid, d, catalog):
    out = []
    en = (english(d) or "").lower()
    for i, e in enumerate(((d.get("containers") or {}).get("cna") or {}).get("affected") or []):
        prod = (e.get("product") or "").lower() if e.get("product") is not None else None
        for c in catalog:
            aliases = [a.lower() for a in (c["aliases"] or []) if a is not None]
            if prod is not None and (prod == c["product_id"] or prod in aliases):
                out.append((cid, c["product_id"], i, "product"))
            elif any(a and a in en for a in aliases):
                out.append((cid, c["product_id"], i, "description"))
    return out


def cve_rows(landing, catalog):
    docs = cve_documents(landing)
    rows = {}
    for cid, (r, d) in docs.items():
        flat = flatten(cid, r, d)
        matches = product_matches(cid, d, catalog)
        affected = ((d.get("containers") or {}).get("cna") or {}).get("affected") or []
        tools = {}
        for _, tool, i, _rule in sorted(matches, key=lambda m: m[2]):
            tools.setdefault(tool, []).append(i)
        for tool, idxs in tools.items():
            ranges = []
            for i in sorted(idxs):
                for v in affected[i].get("versions") or []:
                    if (v.get("status") or "affected") != "affected":
                        continue
                    frm = v.get("version")
                    if frm in ("n/a", "unspecified"):
                        frm = None
                    if v.get("lessThan") is not None:
                        to, inc = v["lessThan"], False
                    elif v.get("lessThanOrEqual") is not None:
                        to, inc = v["lessThanOrEqual"], True
                    else:
                        to, inc = frm, True
                    if frm is None and to is None:
                        continue
                    ranges.append({"from_version": frm, "to_version": to, "from_inclusive": True, "to_inclusive": inc})
            excl = [r_["to_version"] for r_ in ranges if not r_["to_inclusive"]]
            fixed = sort_versions(excl)[-1] if excl else None
            rows[(cid, tool)] = dict(flat, tool_name=tool, affected_ranges=ranges, fixed_in_version=fixed)
    return rows
