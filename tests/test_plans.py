"""Physical plans of the registered queries: no Python evaluation, no cartesian
products, nested-loop joins only where a bounded term set is broadcast for substring
search, and scans that read only the needed columns."""

import inspect

import pytest

from riskloom import queries as q

JOB_QUERIES = { "stream_release_ingest", "stream_critical_alerts"}
SEARCHING = {"tool_search", "universal_search", "cve_product_match", "cve_ranges", "cve_rows", "cve_flatten"}


def catalog():
    out = []
    for name, fn in inspect.getmembers(q, inspect.isfunction):
        if fn.__module__ != q.__name__ or name.startswith("_") or name == "run_folder":
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "base"] and name not in JOB_QUERIES:
            out.append(name)
    return sorted(out)


@pytest.mark.parametrize("name", catalog())
def test_plan_shape(spark, smoke_dir, name):
    df = getattr(q, name)(spark, smoke_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if "BroadcastNestedLoopJoin" in plan:
        assert "instr(" in plan or "scalar-subquery" in plan.lower() or "exists" in plan.lower(), name


def test_scan_prunes_columns(spark, smoke_dir):
    plan = q.eol_window(spark, smoke_dir)._jdf.queryExecution().executedPlan().toString()
    assert "notes" not in plan.split("ReadSchema")[1].split("\n")[0]
    plan = q.cve_stats(spark, smoke_dir)._jdf.queryExecution().executedPlan().toString()
    assert "processed" not in plan.split("ReadSchema")[1].split("\n")[0] or "raw_json" in plan


@pytest.mark.parametrize("name, landing", [
    ("version_list", "release_landing"),
    ("asset_csv_export", "release_landing"),
    ("asset_patch_plan", "release_landing"),
    ("asset_risk_overview", "cve_landing"),
    ("alert_history", "cve_landing"),
])
def test_landed_documents_are_parsed_once(spark, smoke_dir, name, landing):
    """The report reads a stored table several times, not the landing table."""
    assert not [f for f in getattr(q, name)(spark, smoke_dir).inputFiles() if landing in f]
