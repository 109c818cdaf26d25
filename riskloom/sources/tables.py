"""Declared schemas of the landed input tables and a reader that applies them.

Each input is read with its declared schema so that plans never depend on inference,
and a table that is absent reads as an empty frame of the same schema (a lake that has
not received a feed yet still answers every query, with empty or zero results).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "release_landing": T.StructType([
        T.StructField("tool_name", S), T.StructField("version", S), T.StructField("raw_json", S),
        T.StructField("source_type", S), T.StructField("source_url", S), T.StructField("crawled_at", TS),
        T.StructField("processed", T.BooleanType()),
    ]),
    "cve_landing": T.StructType([
        T.StructField("cve_id", S), T.StructField("raw_json", S), T.StructField("crawled_at", TS),
        T.StructField("processed", T.BooleanType()),
    ]),
    "score_responses": T.StructType([
        T.StructField("cve_id", S), T.StructField("response_json", S), T.StructField("fetched_at", TS),
    ]),
    "feed_entries": T.StructType([
        T.StructField("url", S), T.StructField("tool_name", S), T.StructField("title", S),
        T.StructField("published_date", S), T.StructField("updated_date", S), T.StructField("summary", S),
        T.StructField("tags", T.ArrayType(S)), T.StructField("source_feed", S), T.StructField("fetched_at", TS),
    ]),
    "asset_export": T.StructType([
        T.StructField("tool_name", S), T.StructField("version_in_use", S), T.StructField("owner_email", S),
        T.StructField("department", S), T.StructField("project_name", S), T.StructField("team_name", S),
        T.StructField("environment", S), T.StructField("exported_at", TS),
    ]),
    "asset_registry": T.StructType([
        T.StructField("tool_name", S), T.StructField("project_name", S), T.StructField("environment", S),
        T.StructField("department", S), T.StructField("team_name", S), T.StructField("version_in_use", S),
        T.StructField("owner_email", S), T.StructField("registered_at", TS), T.StructField("updated_at", TS),
    ]),
    "api_requests": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("kind", S), T.StructField("tool_name", S),
        T.StructField("from_version", S), T.StructField("to_version", S), T.StructField("tools", T.ArrayType(S)),
        T.StructField("query_text", S), T.StructField("requested_at", TS),
    ]),
    "product_catalog": T.StructType([
        T.StructField("product_id", S), T.StructField("vendor", S), T.StructField("name", S),
        T.StructField("aliases", T.ArrayType(S)), T.StructField("cpe_patterns", T.ArrayType(S)),
    ]),
    "eol_entries": T.StructType([
        T.StructField("tool_name", S), T.StructField("latest_eol_version", S), T.StructField("eol_date", S),
        T.StructField("eos_date", S), T.StructField("notes", S),
    ]),
    "compat_docs": T.StructType([
        T.StructField("tool_name", S), T.StructField("requested_version", S), T.StructField("body_json", S),
        T.StructField("fetched_at", TS),
    ]),
    "license_events": T.StructType([
        T.StructField("tool_name", S), T.StructField("from_version", S), T.StructField("to_version", S),
        T.StructField("old_license", S), T.StructField("new_license", S), T.StructField("changed_at", T.DateType()),
    ]),
    "feed_documents": T.StructType([T.StructField("source_feed", S), T.StructField("tool_name", S), T.StructField("body_xml", S), T.StructField("fetched_at", TS)]),
    "list_requests": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("list_name", S), T.StructField("tool_name", S), T.StructField("severity", S),
        T.StructField("lifecycle_status", S), T.StructField("search", S), T.StructField("days", T.IntegerType()), T.StructField("page", T.IntegerType()),
        T.StructField("page_size", T.IntegerType()), T.StructField("requested_at", TS),
    ]),
    "config_overrides": T.StructType([T.StructField("tool_name", S), T.StructField("body_json", S)]),
    "tracker_versions": T.StructType([
        T.StructField("fetch_id", T.LongType()), T.StructField("project_key", S), T.StructField("tool_name", S),
        T.StructField("fetched_at", TS), T.StructField("versions", T.ArrayType(T.StructType([
            T.StructField("name", S), T.StructField("released", T.BooleanType()),
            T.StructField("archived", T.BooleanType()), T.StructField("release_date", S),
        ]))),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file system that Spark reads ``path`` from has it; other errors are raised."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed input table with its declared schema (empty when absent)."""
    schema = INPUT_SCHEMAS[name]
    path = table_path(base, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
