"""Readers that turn landed files into the input tables.

Connectors drop raw payloads as files: one JSON payload per file for release notes, one
vulnerability document per line for CVE feeds, and JSON reference files (end-of-life
map, product catalog, asset seed). These readers turn such folders into rows of the
declared input schemas with Spark's file sources, so a landing folder of any size is
read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import payloads as P
from riskloom.sources.tables import INPUT_SCHEMAS, path_exists

_LANDING_FIELDS = T.StructType([
    T.StructField("tag_name", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("tool_name", T.StringType()), T.StructField("html_url", T.StringType()),
    T.StructField("source_url", T.StringType()),
])


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def release_payload_files(spark: SparkSession, path: str, source_type: str, tool_name: str | None = None,
                          crawled_at: Column | None = None) -> DataFrame:
    """Release landing rows from a folder of JSON payload files (one payload per file).

    version = tag_name, else the payload's version, else "unknown"; source_url =
    html_url, else the payload's source_url, else ""; the tool comes from the payload or
    ``tool_name``; crawled_at defaults to the file's modification time; processed=false.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.col("value").alias("raw_json"), F.col("_metadata.file_modification_time").alias("_mtime")
    )
    p = F.from_json("raw_json", _LANDING_FIELDS)
    return files.select(
        F.coalesce(_blank_to_null(p["tool_name"]), F.lit(tool_name)).alias("tool_name"),
        F.coalesce(_blank_to_null(p["tag_name"]), _blank_to_null(p["version"]), F.lit("unknown")).alias("version"),
        "raw_json",
        F.lit(source_type).alias("source_type"),
        F.coalesce(_blank_to_null(p["html_url"]), _blank_to_null(p["source_url"]), F.lit("")).alias("source_url"),
        (crawled_at if crawled_at is not None else F.col("_mtime")).cast("timestamp").alias("crawled_at"),
        F.lit(False).alias("processed"),
    )


def bronze_scan(landing: DataFrame, tools: list[str] | None = None, run_date: str | None = None,
                reprocess: bool = False) -> DataFrame:
    """Landing rows for one run: optional tool list, only unprocessed rows unless
    reprocessing, optionally only rows crawled on ``run_date`` (UTC). The filters are
    plain column predicates, so they reach the parquet scan."""
    out = landing
    if tools:
        out = out.filter(F.col("tool_name").isin(*tools))
    if not reprocess:
        out = out.filter(~F.col("processed"))
    if run_date:
        start = F.lit(run_date).cast("date").cast("timestamp")
        out = out.filter((F.col("crawled_at") >= start) & (F.col("crawled_at") < start + F.expr("INTERVAL 1 DAY")))
    return out


def cve_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """CVE landing rows from JSON-lines files (one document per line). The landing id is
    the document's cveId (empty when absent); crawled_at is the document's
    ``_crawled_at`` when it parses, else the file's modification time."""
    lines = spark.read.text(path).select(
        F.col("value").alias("raw_json"), F.col("_metadata.file_modification_time").alias("_mtime")
    ).filter(F.trim("raw_json") != "")
    meta = F.from_json("raw_json", "cveMetadata struct<cveId:string>, _crawled_at string")
    return lines.select(
        F.coalesce(meta["cveMetadata"]["cveId"], F.lit("")).alias("cve_id"),
        "raw_json",
        F.coalesce(P.parse_iso_timestamp(meta["_crawled_at"]), F.col("_mtime").cast("timestamp")).alias("crawled_at"),
        F.lit(False).alias("processed"),
    )


_EOL_ENTRY = "struct<latest_eol_version:string,eol_date:string,eos_date:string,notes:string>"


def eol_reference(spark: SparkSession, path: str) -> DataFrame:
    """eol_entries rows from JSON files shaped ``{"tools": {tool: {...}}}``; a missing
    folder gives an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], INPUT_SCHEMAS["eol_entries"])
    docs = spark.read.option("wholetext", True).text(path)
    tools = F.from_json("value", f"tools map<string,{_EOL_ENTRY}>")["tools"]
    return docs.select(F.explode(tools).alias("tool_name", "e")).select(
        "tool_name", "e.latest_eol_version", "e.eol_date", "e.eos_date", "e.notes"
    )


def json_array_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Rows of ``table`` from JSON files each holding an array of objects (the product
    catalog, the asset seed)."""
    schema = INPUT_SCHEMAS[table]
    return spark.read.schema(schema).option("multiLine", True).json(path)


def compat_files(spark: SparkSession, path: str, tool_name: str, requested_version: str = "latest") -> DataFrame:
    """compat_docs rows from compatibility JSON files of one tool (list or object)."""
    return spark.read.option("wholetext", True).text(path).select(
        F.lit(tool_name).alias("tool_name"), F.lit(requested_version).alias("requested_version"),
        F.col("value").alias("body_json"), F.col("_metadata.file_modification_time").cast("timestamp").alias("fetched_at"),
    )
