"""Snapshot tables, incremental jobs, asset sync and streaming: round trips and
idempotence on small tables built here."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from helpers import frame, release, ts
from riskloom.plans import assets as A
from riskloom.plans import releases as R


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_asset_sync(spark, scratch):
    releases = R.ReleaseBuild(frame(spark, "release_landing", [release("kestrel", {"tag_name": "1.0.0"})])).rows
    # Invented inventory rows; the addresses are made up for the test.
    registry = frame(spark, "asset_registry", [
        {"tool_name": "kestrel", "project_name": "p1", "environment": "production", "version_in_use": "0.9.0",
         "owner_email": "owner1@example.com", "registered_at": ts(2024, 1, 1), "updated_at": ts(2024, 1, 1)},
        {"tool_name": "kestrel", "project_name": "gone", "environment": "staging", "version_in_use": "0.9.0",
         "registered_at": ts(2024, 1, 1), "updated_at": ts(2024, 1, 1)},
    ])
    export = frame(spark, "asset_export", [
        {"tool_name": " kestrel ", "project_name": " p1 ", "environment": "", "version_in_use": " 1.0.0 ", "owner_email": "", "exported_at": ts(2026, 1, 1)},
        {"tool_name": "kestrel", "project_name": "p1", "environment": None, "version_in_use": "0.8.0", "exported_at": ts(2025, 1, 1)},
        {"tool_name": "kestrel", "project_name": "new", "environment": "staging", "version_in_use": "v1.0.0", "exported_at": ts(2026, 1, 1)},
        {"tool_name": "unknown-tool", "project_name": "x", "version_in_use": "1", "exported_at": ts(2026, 1, 1)},
        {"tool_name": "kestrel", "project_name": "y", "version_in_use": "  ", "exported_at": ts(2026, 1, 1)},
    ])
    as_of = F.lit(dt.datetime(2027, 1, 1)).cast("timestamp")
    sync = A.asset_inventory_sync(export, registry, releases, as_of)
    got = {(r.tool_name, r.project_name, r.environment): r for r in sync.table.collect()}
    assert set(got) == {("kestrel", "p1", "production"), ("kestrel", "new", "staging")}
    assert got[("kestrel", "p1", "production")].version_in_use == "1.0.0"
    assert got[("kestrel", "p1", "production")].owner_email is None
    assert got[("kestrel", "p1", "production")].registered_at == ts(2024, 1, 1)
    assert got[("kestrel", "new", "staging")].registered_at == ts(2027, 1, 1)
    assert sync.rejected.count() == 2
    # an export without a valid row keeps the registry as it is
    empty = A.asset_inventory_sync(export.limit(0), registry, releases, as_of).table
    assert rows_of(empty, ["project_name", "version_in_use"]) == rows_of(registry, ["project_name", "version_in_use"])
