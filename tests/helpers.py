"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

from riskloom.sources.tables import INPUT_SCHEMAS

UTC = dt.timezone.utc



def ts(*args):
    return dt.datetime(*args)


def frame(spark, name, rows):
    """A DataFrame of an input table from dicts (missing columns are null)."""
    schema = INPUT_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def write_table(spark, base, name, rows):
    frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")


def read_rows(base, name):
    """Rows of a landed table as dicts, timestamps made naive UTC like Spark returns them."""
    out = []
    for r in pq.read_table(f"{base}/{name}.parquet").to_pylist():
        for k, v in list(r.items()):
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(UTC).replace(tzinfo=None)
        out.append(r)
    return out


def release(tool, raw, source_type="github", crawled=(2025, 1, 1), processed=True, source_url=None, version=None):
    return {
        "tool_name": tool, "version": version or "landed", "raw_json": raw if isinstance(raw, str) else json.dumps(raw),
        "source_type": source_type, "source_url": source_url, "crawled_at": ts(*crawled), "processed": processed,
    }
