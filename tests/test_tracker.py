"""Newest released version of tracker projects, against the packaging library."""

import random

from packaging.version import InvalidVersion, Version
from pyspark.sql import functions as F

from helpers import frame, read_rows, ts
from riskloom.plans.tracker import latest_released, name_key


def expected(rows):
    last = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["fetch_id"])):
        last[r["project_key"]] = r
    out = {}
    for project, r in last.items():
        names = {}
        for v in r["versions"] or []:
            if v["released"] and not v["archived"]:
                try:
                    names[Version(v["name"] or "")] = v["name"]
                except InvalidVersion:
                    pass
        if names:
            out[project] = (names[max(names)], len(names))
    return out


def test_latest_released(spark, smoke_dir):
    listed = lambda *versions: [{"name": n, "released": r, "archived": a, "release_date": None} for n, r, a in versions]
    rows = [
        {"fetch_id": 1, "project_key": "A", "tool_name": "a", "fetched_at": ts(2025, 1, 1), "versions": listed(("9.0", True, False))},
        {"fetch_id": 2, "project_key": "A", "tool_name": "a", "fetched_at": ts(2025, 1, 2), "versions": listed(("1.0", True, None), ("2.0", True, True))},
        {"fetch_id": 3, "project_key": "A", "tool_name": "a", "fetched_at": ts(2025, 1, 2), "versions": listed(
            ("v1.9", True, None), ("1.10.0", True, False), ("1.10.0.0", True, False), ("3.0", True, True), ("4.0", None, False), ("5.x", True, False), (None, True, False))},
        {"fetch_id": 4, "project_key": "B", "tool_name": "b", "fetched_at": ts(2025, 1, 1), "versions": None},
    ]
    got = lambda rows: {r.project_key: (r.latest_released, r.released_versions) for r in latest_released(frame(spark, "tracker_versions", rows)).collect()}
    assert got(rows) == expected(rows) == {"A": ("1.10.0.0", 2)}
    table = read_rows(smoke_dir, "tracker_versions")
    assert got(table) == expected(table)


def test_name_order(spark):
    names = "1.0.dev1 1.0a1.dev2 1.0a1 1.0-ALPHA.2 1.0b 1.0-beta.11 1.0-rc.1 1.0 1.0+a 1.0+a.b 1.0+5 1.0-1 1.0.post2.dev1 1.0.post2 1.0.1 1.10 20 1!0.1".split()
    assert names == sorted(names, key=Version)
    shuffled = random.Random(1).sample(names, len(names))
    rows = spark.createDataFrame([(n,) for n in shuffled + ["1.0-SNAPSHOT", "1.x", "tool-1.0", ""]], "name string")
    keyed = rows.withColumn("key", name_key(F.col("name"))).filter("key is not null")
    assert [r.name for r in keyed.orderBy("key").collect()] == names
