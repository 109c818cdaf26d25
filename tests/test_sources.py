"""Landing-file readers on small folders written here (payloads are made up for the
test)."""

import json
import os

from pyspark.sql import functions as F

from riskloom.plans.lifecycle import requested_entries
from riskloom.plans.serving import page_meta, sorted_by
from riskloom.sources import landing as L


def write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_release_payload_files(spark, scratch):
    d = f"{scratch}/rel"
    write(d, "a.json", json.dumps({"tag_name": "v1.0.0", "body": "- x\n- y", "html_url": "https://e.example.org/1"}))
    write(d, "b.json", json.dumps({"tool_name": "t2", "version": "2.0", "issues": [], "source_url": "https://t.example.org"}))
    write(d, "c.json", json.dumps({"tag_name": "", "body": "no tag"}))
    rows = {r.version: r for r in L.release_payload_files(spark, d, "github", tool_name="t1").collect()}
    assert rows["v1.0.0"].tool_name == "t1" and rows["v1.0.0"].source_url == "https://e.example.org/1"
    assert rows["2.0"].tool_name == "t2" and rows["2.0"].source_url == "https://t.example.org"
    assert rows["unknown"].source_url == "" and rows["unknown"].processed is False
    assert rows["v1.0.0"].raw_json.startswith("{")


def test_bronze_scan_filters(spark):
    from helpers import frame, release

    df = frame(spark, "release_landing", [
        release("a", {}, crawled=(2025, 1, 1), processed=False), release("b", {}, crawled=(2025, 1, 1), processed=True),
        release("a", {}, crawled=(2025, 1, 2), processed=False),
    ])
    assert L.bronze_scan(df, tools=["a"], run_date="2025-01-01").count() == 1
    assert L.bronze_scan(df, reprocess=True).count() == 3


def test_cve_jsonl_and_reference_files(spark, scratch):
    d = f"{scratch}/cve"
    docs = [{"cveMetadata": {"cveId": "CVE-2026-0001"}, "_crawled_at": "2026-01-02T03:04:05Z"}, {"cveMetadata": {}}]
    write(d, "feed.jsonl", "\n".join(json.dumps(x) for x in docs) + "\n\n{truncated")
    rows = sorted((r.cve_id, str(r.crawled_at)[:19]) for r in L.cve_jsonl(spark, d).collect())
    assert ("CVE-2026-0001", "2026-01-02 03:04:05") in rows and len(rows) == 3
    e = f"{scratch}/eol"
    write(e, "eol.json", json.dumps({"tools": {"t1": {"latest_eol_version": "1.0", "eol_date": "2026-01-01", "eos_date": "TBD", "notes": None}}}))
    assert [tuple(r) for r in L.eol_reference(spark, e).collect()] == [("t1", "1.0", "2026-01-01", "TBD", None)]
    c = f"{scratch}/cat"
    write(c, "catalog.json", json.dumps([{"product_id": "t1", "vendor": "v", "name": "T1", "aliases": ["x"], "cpe_patterns": []}]))
    assert L.json_array_file(spark, c, "product_catalog").first().aliases == ["x"]


def test_requested_compat_entry(spark):
    docs = spark.createDataFrame([
        ("t", "latest", json.dumps([{"version": "3.6.1"}, {"version": "3.5.2"}])),
        ("t", "3.5", json.dumps([{"version": "3.6.1"}, {"version": "3.5.2", "java_min": "11"}])),
        ("t", "2.0", json.dumps({"version": "2.0.0"})),
        ("t", "9", "[{\"version\": \"1"),
    ], "tool_name string, requested_version string, body_json string").withColumn("fetched_at", F.current_timestamp())
    got = sorted((r.requested_version, r.version, r.java_min) for r in requested_entries(docs).collect())
    assert got == [("2.0", "2.0.0", None), ("3.5", "3.5.2", "11"), ("latest", "3.6.1", None)]


def test_sort_and_paging(spark):
    df = spark.createDataFrame([("b", 2), ("A", None), (None, 1), ("c", 3)], "name string, n int")
    assert [r.name for r in sorted_by(df, "name").orderBy("position").collect()] == ["A", "b", "c", None]
    assert [r.n for r in sorted_by(df, "n", descending=True).orderBy("position").collect()] == [3, 2, 1, None]
    m = page_meta(df, 3, 1).first()
    assert (m.total, m.pages, m.has_next, m.has_prev) == (4, 2, True, False)


def test_plain_and_schemed_paths(spark, smoke_dir):
    from riskloom.sources.tables import read_input

    count = read_input(spark, smoke_dir, "release_landing").count()
    assert count > 0
    assert read_input(spark, f"file:{smoke_dir}", "release_landing").count() == count
    assert read_input(spark, f"file://{smoke_dir}", "release_landing").count() == count
    assert read_input(spark, f"{smoke_dir}/absent", "release_landing").count() == 0
