"""Lifecycle and compatibility: end-of-life views, compatibility documents, the
dependency graph between tools and licence history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskloom.functions import payloads as P
from riskloom.functions.version import satisfies, version_key
from riskloom.operators.graph import reachable_pairs, shortest_distances
from riskloom.operators.ranking import global_position
from riskloom.plans.gold import lifecycle_status

def strict_date(c: Column) -> Column:
    """A ``yyyy-MM-dd`` string that is a real calendar date, else null."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def eol_rows(entries: DataFrame) -> DataFrame:
    return entries.select(
        "tool_name", "latest_eol_version",
        strict_date(F.col("eol_date")).alias("eol_date"),
        strict_date(F.col("eos_date")).alias("eos_date"),
        "notes",
    )


def days_until(date_col: Column, as_of_date: Column) -> Column:
    return F.datediff(date_col, as_of_date)


def eol_status(eol: DataFrame, as_of_date: Column) -> DataFrame:
    known = eol.filter(F.col("eol_date").isNotNull()).select(
        "tool_name", "eol_date", "eos_date",
        days_until(F.col("eol_date"), as_of_date).alias("days_remaining"),
        lifecycle_status(F.col("eol_date"), as_of_date).alias("lifecycle_status"),
    )
    return global_position(known, [F.col("eol_date"), F.col("tool_name")])


def eol_window(eol: DataFrame, as_of_date: Column, span_days: int = 180) -> DataFrame:
    days = days_until(F.col("eol_date"), as_of_date)
    return (
        eol.filter(F.col("eol_date").isNotNull())
        .select("tool_name", "eol_date", days.alias("days"))
        .filter(F.abs("days") <= span_days)
        .withColumn("approaching", (F.col("days") > 0) & (F.col("days") <= 90))
    )


def eol_progress(eol: DataFrame, as_of_date: Column, span_days: int = 180) -> DataFrame:
    days = days_until(F.col("eol_date"), as_of_date)
    elapsed = F.datediff(as_of_date, F.date_sub(F.col("eol_date"), span_days))
    progress = F.least(F.greatest(F.lit(100.0) * elapsed / F.lit(float(span_days)), F.lit(0.0)), F.lit(100.0))
    return eol.filter(F.col("eol_date").isNotNull()).select(
        "tool_name", progress.cast("double").alias("progress"), F.greatest(days, F.lit(0)).alias("days_left")
    )


def compat_rows(docs: DataFrame) -> DataFrame:
    """One row per (tool, version) from parseable compatibility documents; the newest
    document wins (then the greatest body, then the first entry)."""
    body = F.col("body_json")
    is_list = F.json_array_length(body).isNotNull()
    is_object = P.is_json_object(body)
    entries = (
        F.when(is_list, F.from_json(body, T.ArrayType(P.COMPAT_ENTRY)))
        .when(is_object, F.array(F.from_json(body, P.COMPAT_ENTRY)))
    )
    exploded = docs.select(
        "tool_name", "fetched_at", "body_json", F.posexplode(entries).alias("pos", "e")
    ).filter(F.col("e.version").isNotNull())
    deps = F.array_sort(F.map_entries(F.coalesce(F.col("e.dependencies"), F.create_map().cast("map<string,string>"))))
    winner = F.struct(
        F.col("fetched_at"), F.col("body_json"), (-F.col("pos")).alias("neg_pos"),
        F.col("e.java_min").alias("java_min"), F.col("e.scala").alias("scala"), deps.alias("deps"),
    )
    best = exploded.groupBy("tool_name", F.col("e.version").alias("version")).agg(F.max(winner).alias("w"))
    return best.select(
        "tool_name", "version",
        F.col("w.java_min").alias("java_min"),
        F.col("w.scala").alias("scala"),
        F.transform("w.deps", lambda kv: F.struct(kv["key"].alias("name"), kv["value"].alias("spec"))).alias("dependencies"),
    )


def compat_matrix(compat: DataFrame, newest: int = 20) -> DataFrame:
    """Dependency specs of each tool's ``newest`` highest documented versions (long form)."""
    w = Window.partitionBy("tool_name").orderBy(version_key("version").desc(), F.col("version").desc())
    top = compat.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= newest)
    return top.select("tool_name", "version", F.explode("dependencies").alias("d")).select(
        "tool_name", "version", F.col("d.name").alias("dependency"), F.col("d.spec").alias("spec")
    )


def dependency_edges(gold: DataFrame, compat: DataFrame) -> DataFrame:
    """Edges source → target from the compatibility entry of each tool's latest version,
    kept when the dependency is itself a known tool."""
    latest = gold.select("tool_name", F.col("latest_version").alias("version"))
    entries = compat.join(latest, ["tool_name", "version"])
    deps = entries.select(F.col("tool_name").alias("source_tool"), F.explode("dependencies").alias("d")).select(
        "source_tool", F.col("d.name").alias("target_tool"), F.col("d.spec").alias("spec")
    )
    known = gold.select(F.col("tool_name").alias("target_tool"))
    return deps.join(known, "target_tool", "left_semi").select("source_tool", "target_tool", "spec")


def eol_impacted_tools(gold: DataFrame, edges: DataFrame, as_of_date: Column) -> DataFrame:
    """Tools that depend, directly or transitively, on a tool past end of life."""
    eol_nodes = gold.filter(lifecycle_status(F.col("eol_date"), as_of_date) == "EOL").select(F.col("tool_name").alias("node"))
    e = edges.select(F.col("source_tool").alias("src"), F.col("target_tool").alias("dst"))
    dist = shortest_distances(eol_nodes, e)
    return dist.select(F.col("node").alias("tool_name"), F.col("depth").cast("int").alias("depth"))


def dependency_risk(gold: DataFrame, edges: DataFrame) -> DataFrame:
    """For every tool the open CVEs of all tools that it needs, directly or through others."""
    pairs = reachable_pairs(edges.select(F.col("source_tool").alias("src"), F.col("target_tool").alias("dst"))).filter("src != dst")
    risk = gold.select(F.col("tool_name").alias("dst"), F.col("total_cve_critical").alias("c"), F.col("total_cve_high").alias("h"))
    needed = pairs.join(risk, "dst").groupBy(F.col("src").alias("tool_name")).agg(
        F.count(F.lit(1)).alias("n_dependencies"), F.sum("c").alias("inherited_critical"), F.sum("h").alias("inherited_high"),
        F.min_by("dst", F.struct(-F.col("c"), -F.col("h"), "dst")).alias("worst"),
    )
    counts = ["n_dependencies", "inherited_critical", "inherited_high"]
    return gold.select("tool_name").join(needed, "tool_name", "left").select(
        "tool_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.when(F.col("inherited_critical") + F.col("inherited_high") > 0, F.col("worst")).alias("worst_dependency"),
    )


def version_compatibility(requested: DataFrame, sectioned: DataFrame, compat: DataFrame) -> DataFrame:
    """For each requested (request_id, tool_name, version) that is a known release: its date, its
    numbers of breaking changes and deprecations, and what exactly that version needs."""
    releases = sectioned.select(
        "tool_name", "version", "release_date", F.size("breaking_changes").cast("bigint").alias("n_breaking"), F.size("deprecated_apis").cast("bigint").alias("n_deprecated")
    )
    return requested.join(releases, ["tool_name", "version"]).join(compat, ["tool_name", "version"], "left").select(
        "request_id", "tool_name", "version", "release_date", "n_breaking", "n_deprecated", "java_min", "scala", "dependencies"
    )


def spec_matches(gold: DataFrame, edges: DataFrame) -> DataFrame:
    target_latest = gold.select(F.col("tool_name").alias("target_tool"), F.col("latest_version").alias("version"))
    j = edges.join(target_latest, "target_tool")
    return j.select("source_tool", "target_tool", "spec", "version", satisfies(F.col("version"), F.col("spec")).alias("satisfied"))


def license_history(events: DataFrame) -> DataFrame:
    w = Window.partitionBy("tool_name").orderBy(
        F.col("changed_at").desc_nulls_last(), version_key("to_version").desc(), F.col("to_version").desc(),
        "old_license", "new_license", "from_version",
    )
    return events.select(
        "tool_name", F.row_number().over(w).cast("int").alias("position"),
        "from_version", "to_version", "old_license", "new_license", "changed_at",
    )


def current_license(events: DataFrame, default: str = "Apache 2.0") -> DataFrame:
    """(tool_name, license): the newest licence of each tool (latest change, then the
    greatest to_version in version order)."""
    best = events.groupBy("tool_name").agg(
        F.max(F.struct(
            F.col("changed_at").isNotNull().alias("dated"), F.col("changed_at"),
            version_key("to_version").alias("k"), F.col("to_version"), F.col("new_license"),
        )).alias("w")
    )
    return best.select("tool_name", F.coalesce(F.col("w.new_license"), F.lit(default)).alias("license"))


# DuckDB statements of the end-of-life queries over the landed tables, used to check the
# plans above (as_of = 2027-01-01).
EOL_ROWS_SQL = """
SELECT tool_name, latest_eol_version,
       CASE WHEN regexp_full_match(eol_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(eol_date, '%Y-%m-%d') AS DATE) END AS eol_date,
       CASE WHEN regexp_full_match(eos_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(eos_date, '%Y-%m-%d') AS DATE) END AS eos_date,
       notes
FROM eol_entries
"""

EOL_STATUS_SQL = f"""
WITH e AS ({EOL_ROWS_SQL})
SELECT tool_name, eol_date, eos_date,
       CAST(eol_date - DATE '2027-01-01' AS INTEGER) AS days_remaining,
       CASE WHEN eol_date < DATE '2027-01-01' THEN 'EOL'
            WHEN eol_date < DATE '2027-01-01' + INTERVAL 90 DAY THEN 'Maintenance'
            ELSE 'Active' END AS lifecycle_status,
       CAST(row_number() OVER (ORDER BY eol_date, tool_name) AS INTEGER) AS position
FROM e WHERE eol_date IS NOT NULL
"""

EOL_WINDOW_SQL = f"""
WITH e AS ({EOL_ROWS_SQL})
SELECT tool_name, eol_date, CAST(eol_date - DATE '2027-01-01' AS INTEGER) AS days,
       (eol_date - DATE '2027-01-01') > 0 AND (eol_date - DATE '2027-01-01') <= 90 AS approaching
FROM e WHERE eol_date IS NOT NULL AND abs(eol_date - DATE '2027-01-01') <= 180
"""

EOL_PROGRESS_SQL = f"""
WITH e AS ({EOL_ROWS_SQL})
SELECT tool_name,
       least(greatest(100.0 * (DATE '2027-01-01' - CAST(eol_date - INTERVAL 180 DAY AS DATE)) / 180.0, 0.0), 100.0) AS progress,
       CAST(greatest(0, eol_date - DATE '2027-01-01') AS INTEGER) AS days_left
FROM e WHERE eol_date IS NOT NULL
"""


def requested_entries(docs: DataFrame) -> DataFrame:
    """The entry each compatibility document was fetched for: the first entry of a list
    when ``requested_version`` is "latest", else the first whose version starts with
    the requested prefix; a single object is its own entry."""
    body = F.col("body_json")
    entries = (
        F.when(F.json_array_length(body).isNotNull(), F.from_json(body, T.ArrayType(P.COMPAT_ENTRY)))
        .when(P.is_json_object(body), F.array(F.from_json(body, P.COMPAT_ENTRY)))
    )
    pick = F.when(
        F.col("requested_version") == "latest", F.get(F.col("_entries"), 0)
    ).otherwise(F.get(F.filter("_entries", lambda e: e["version"].startswith(F.col("requested_version"))), 0))
    return (
        docs.withColumn("_entries", entries)
        .withColumn("e", pick)
        .filter(F.col("e").isNotNull())
        .select("tool_name", "requested_version", "fetched_at", F.col("e.version").alias("version"),
                F.col("e.java_min").alias("java_min"), F.col("e.scala").alias("scala"),
                F.col("e.dependencies").alias("dependencies"))
    )
