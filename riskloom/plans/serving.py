"""Serving queries over silver and gold: catalog, detail, search, CVE reports.

Every query here is set-based: requests are a table, answered with joins rather than a
loop per request. Orderings that feed a position or a top-k are total (they end in key
columns), so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.version import normalize_tag
from riskloom.operators.ranking import global_position, top_k
from riskloom.operators.search import sanitize_term, substring_matches
from riskloom.operators.version_ranges import expand_ranges
from riskloom.plans.cves import cve_counts, range_rows
from riskloom.plans.gold import cve_risk, lifecycle_status, severity_order

SEVERITIES = ["Critical", "High", "Medium", "Low"]


def tool_catalog(gold: DataFrame, as_of_date: Column, page_size: int = 20) -> DataFrame:
    base = gold.select(
        "tool_name", "latest_version",
        lifecycle_status(F.col("eol_date"), as_of_date).alias("lifecycle_status"),
        cve_risk(F.col("total_cve_critical"), F.col("total_cve_high")).alias("cve_risk"),
        "eol_date",
    )
    ranked = global_position(base, [severity_order(F.col("cve_risk")), F.col("tool_name")])
    return ranked.withColumn("page", (F.floor((F.col("position") - 1) / page_size) + 1).cast("int"))


def search_requests(requests: DataFrame) -> DataFrame:
    """(request_id, term) of search requests with a non-blank sanitised term."""
    return (
        requests.filter(F.col("kind") == "search")
        .select("request_id", sanitize_term(F.col("query_text")).alias("term"))
        .filter(F.col("term").isNotNull() & (F.col("term") != ""))
    )


def tool_search(gold: DataFrame, requests: DataFrame) -> DataFrame:
    req = search_requests(requests)
    hits = substring_matches(req, gold.select("tool_name", F.col("tool_name").alias("text")), ["tool_name"])
    return req.join(hits, "term").select("request_id", "tool_name")


def tool_detail(gold: DataFrame, cve_rows: DataFrame, sectioned: DataFrame, ranked: DataFrame,
                as_of_date: Column, recent: int = 5) -> DataFrame:
    counts = cve_rows.groupBy("tool_name").agg(
        *[F.count_if(F.col("severity") == s).alias(f"n_{s.lower()}") for s in SEVERITIES]
    )
    versions = ranked.groupBy("tool_name").agg(F.count(F.lit(1)).alias("version_count"))
    breaking = sectioned.filter(F.size("breaking_changes") > 0).select("tool_name", "version", "release_date").join(
        ranked.select("tool_name", "version", "key"), ["tool_name", "version"]
    )
    top = top_k(
        breaking, ["tool_name"],
        [F.col("release_date").desc_nulls_last(), F.col("key").desc(), F.col("version").desc()], recent, rank_name="r",
    )
    recent_list = top.groupBy("tool_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "version"))), lambda x: x["version"]).alias("recent_breaking")
    )
    j = gold.join(counts, "tool_name", "left").join(versions, "tool_name", "left").join(recent_list, "tool_name", "left")
    return j.select(
        "tool_name", "latest_version",
        lifecycle_status(F.col("eol_date"), as_of_date).alias("lifecycle_status"),
        *[F.coalesce(f"n_{s.lower()}", F.lit(0)).cast("bigint").alias(f"n_{s.lower()}") for s in SEVERITIES],
        F.coalesce("version_count", F.lit(0)).cast("bigint").alias("version_count"),
        F.coalesce("recent_breaking", F.array().cast("array<string>")).alias("recent_breaking"),
    )


def version_list(sectioned: DataFrame, ranked: DataFrame, cve_rows: DataFrame) -> DataFrame:
    counts = cve_counts(cve_rows, ranked, {"cve_count": F.lit(True)})
    w = Window.partitionBy("tool_name").orderBy("rank")
    pred = ranked.select("tool_name", "version", F.lag("version").over(w).alias("pred"))
    return (
        sectioned.select("tool_name", "version", "release_date", (F.size("breaking_changes") > 0).alias("has_breaking"))
        .join(pred, ["tool_name", "version"], "left")
        .join(counts, ["tool_name", "version"], "left")
        .select(
            "tool_name", "version", "release_date", "has_breaking",
            F.coalesce("cve_count", F.lit(0)).cast("bigint").alias("cve_count"),
            F.coalesce("pred", F.lit("0.0.0")).alias("predecessor"),
        )
    )


def version_requests(requests: DataFrame, kind: str) -> DataFrame:
    """(request_id, tool, from_v, to_v) with the tool lower-cased/trimmed and versions
    normalised; invalid versions are null."""
    r = requests.filter(F.col("kind") == kind)
    return r.select(
        "request_id",
        F.lower(F.trim("tool_name")).alias("tool"),
        normalize_tag("from_version")["version"].alias("from_v"),
        normalize_tag("to_version")["version"].alias("to_v"),
    )


def version_detail(cve_rows: DataFrame, requests: DataFrame) -> DataFrame:
    req = version_requests(requests, "version_detail").filter(F.col("from_v").isNotNull() & F.col("tool").isNotNull())
    points = req.select("tool", F.col("from_v").alias("version"))
    hit = expand_ranges(range_rows(cve_rows), points, ["cve_id"])
    j = req.join(hit, (req.tool == hit.tool) & (req.from_v == hit.version)).select("request_id", "cve_id", hit.tool.alias("tool_name"))
    return j.join(cve_rows, ["cve_id", "tool_name"]).select("request_id", "cve_id", "severity", "cvss_score", "fixed_in_version")


def risk_matrix(gold: DataFrame) -> DataFrame:
    base = gold.select(
        "tool_name", "latest_version", "total_cve_critical", "total_cve_high", "eol_date",
        cve_risk(F.col("total_cve_critical"), F.col("total_cve_high")).alias("cve_risk"),
    )
    return global_position(base, [F.col("total_cve_critical").desc(), F.col("total_cve_high").desc(), F.col("tool_name")])


def compliance_score(gold: DataFrame) -> DataFrame:
    agg = gold.agg(
        F.count(F.lit(1)).alias("tools"),
        F.count_if(F.col("total_cve_critical") >= 1).alias("bad"),
    )
    score = F.when(F.col("tools") > 0, F.round(F.lit(100.0) * (F.col("tools") - F.col("bad")) / F.col("tools"), 0))
    return agg.select(
        F.col("tools").cast("bigint").alias("tools"), F.col("bad").cast("bigint").alias("bad"),
        score.cast("int").alias("score"),
    )


def stack_comparator(gold: DataFrame, cve_rows: DataFrame, requests: DataFrame, licenses: DataFrame,
                     compat: DataFrame, as_of_date: Column) -> DataFrame:
    names = F.filter(F.transform(F.coalesce("tools", F.array().cast("array<string>")), lambda t: F.trim(t)),
                     lambda t: t.isNotNull() & (t != ""))
    req = (
        requests.filter(F.col("kind") == "stack_compare")
        .select("request_id", names.alias("names"))
        .filter((F.size("names") >= 2) & (F.size("names") <= 5))
        .select("request_id", F.explode(F.array_distinct("names")).alias("tool_name"))
    )
    counts = cve_rows.groupBy("tool_name").agg(
        F.count_if(F.col("severity") == "Critical").alias("critical_cves"),
        F.count_if(F.col("severity") == "High").alias("high_cves"),
        F.count(F.lit(1)).alias("total_cves"),
    )
    java = compat.select("tool_name", F.col("version").alias("latest_version"), F.col("java_min").alias("java_requirement"))
    tools = (
        gold.join(counts, "tool_name", "left")
        .join(licenses, "tool_name", "left")
        .join(java, ["tool_name", "latest_version"], "left")
    )
    j = req.join(tools, "tool_name")
    return j.select(
        "request_id", "tool_name", "latest_version",
        lifecycle_status(F.col("eol_date"), as_of_date).alias("lifecycle_status"),
        cve_risk(F.col("total_cve_critical"), F.col("total_cve_high")).alias("cve_risk"),
        "eol_date",
        F.coalesce("license", F.lit("Apache 2.0")).alias("license"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("critical_cves", "high_cves", "total_cves")],
        "java_requirement",
    )


def missing_tools(release_rows: DataFrame, requests: DataFrame, assets_export: DataFrame) -> DataFrame:
    def clean(c):
        return F.lower(F.trim(c))

    req_names = requests.select(clean(F.col("tool_name")).alias("name")).unionByName(
        requests.select(F.explode(F.coalesce("tools", F.array().cast("array<string>"))).alias("t")).select(clean(F.col("t")).alias("name"))
    ).withColumn("source", F.lit("request"))
    asset_names = assets_export.select(clean(F.col("tool_name")).alias("name")).withColumn("source", F.lit("asset"))
    names = req_names.unionByName(asset_names).filter(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    known = release_rows.select(F.lower("tool_name").alias("name")).distinct()
    return names.join(known, "name", "left_anti").select("source", "name")


def cve_list(cve_rows: DataFrame, as_of_ts: Column, days: int = 30, severity: str = "All") -> DataFrame:
    recent = cve_rows.filter(
        (F.col("published_at") >= as_of_ts - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("published_at") < as_of_ts)
    )
    if severity != "All":
        recent = recent.filter(F.col("severity") == severity)
    base = recent.select("cve_id", "tool_name", "severity", "cvss_score", "published_at", "fixed_in_version")
    return global_position(base, [F.col("published_at").desc(), F.col("cvss_score").desc_nulls_last(), F.col("cve_id"), F.col("tool_name")])


def cve_stats(cve_rows: DataFrame, as_of_ts: Column) -> DataFrame:
    def within(days):
        return (F.col("published_at") >= as_of_ts - F.expr(f"INTERVAL {days} DAYS")) & (F.col("published_at") < as_of_ts)

    totals = cve_rows.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("severity") == s).alias(s.lower()) for s in SEVERITIES],
        F.count_if(within(7)).alias("new_7d"),
        F.count_if(within(30)).alias("new_30d"),
        F.max("cvss_score").alias("max_cvss"),
    )
    per_tool = cve_rows.groupBy("tool_name").agg(F.count(F.lit(1)).alias("n"))
    # Most rows first, ties to the smallest name.
    top_tool = per_tool.agg(
        F.min_by("tool_name", F.struct((-F.col("n")).alias("neg_n"), F.col("tool_name"))).alias("most_affected_tool")
    )
    both = totals.unionByName(top_tool, allowMissingColumns=True)
    cols = ["total", "critical", "high", "medium", "low", "new_7d", "new_30d", "max_cvss", "most_affected_tool"]
    folded = both.agg(*[F.max(c).alias(c) for c in cols])
    return folded.select(*[F.col(c).cast("bigint").alias(c) for c in cols[:7]], F.col("max_cvss").cast("double"), "most_affected_tool")


def cve_severity_counts(cve_rows: DataFrame) -> DataFrame:
    grp = F.when(F.col("severity").isin(*SEVERITIES), F.col("severity")).otherwise(F.lit("Low"))
    return cve_rows.groupBy("tool_name", grp.alias("severity_group")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def cve_bulletins(cve_rows: DataFrame, severity: str = "All", page_size: int = 10) -> DataFrame:
    rows = cve_rows if severity == "All" else cve_rows.filter(F.col("severity") == severity)
    out = global_position(
        rows.select("cve_id", "tool_name", "severity", "cvss_score", "published_at"),
        [F.col("published_at").desc_nulls_last(), F.col("cvss_score").desc_nulls_last(), F.col("cve_id"), F.col("tool_name")],
    )
    return out.withColumn("page", (F.floor((F.col("position") - 1) / page_size) + 1).cast("int"))


def universal_search(cve_rows: DataFrame, gold: DataFrame, release_rows: DataFrame, ranked: DataFrame,
                     requests: DataFrame, per_section: int = 5) -> DataFrame:
    """Up to ``per_section`` CVEs, tools and releases that contain each requested term.

    Texts are searched once each, not once for every row that has them: a CVE once for all its
    tools, a tool name or version string once for all its releases. Of the rows that share a
    text only the first few can be among the first hits of a term.
    """
    req = search_requests(requests)
    terms = req.select("term")

    cves = cve_rows.select("cve_id", "cvss_score", "description").distinct()
    cve_texts = cves.select("cve_id", "cvss_score", F.explode(F.array("cve_id", "description")).alias("text"))
    cve_hits = substring_matches(terms, cve_texts, ["cve_id", "cvss_score"]).distinct()
    by_score = [F.col("cvss_score").desc_nulls_last(), F.col("cve_id")]
    first_cves = top_k(cve_hits, ["term"], by_score, per_section).drop("position")
    cve_top = top_k(first_cves.join(cve_rows.select("cve_id", "tool_name"), "cve_id"), ["term"], [*by_score, F.col("tool_name")], per_section)
    cve_sec = cve_top.select("term", F.lit("cve").alias("section"), "position", F.col("cve_id").alias("item"))

    tool_hits = substring_matches(terms, gold.select("tool_name", F.col("tool_name").alias("text")), ["tool_name"])
    tool_top = top_k(tool_hits, ["term"], [F.col("tool_name")], per_section)
    tool_sec = tool_top.select("term", F.lit("tool").alias("section"), "position", F.col("tool_name").alias("item"))

    rel = release_rows.select("tool_name", "version", "release_date").join(ranked.select("tool_name", "version", "rank"), ["tool_name", "version"])
    newest = [F.col("release_date").desc_nulls_last(), F.col("tool_name"), F.col("rank").desc()]
    named = [top_k(rel, [c], newest, per_section).withColumn("text", F.col(c)).drop("position") for c in ("version", "tool_name")]
    releases = named[0].unionByName(named[1])
    text_hits = substring_matches(terms, releases.select("text", F.col("text").alias("found")).distinct(), ["found"])
    v_hits = text_hits.join(releases.withColumnRenamed("text", "found"), "found").drop("found").distinct()
    v_top = top_k(v_hits, ["term"], newest, per_section)
    v_sec = v_top.select("term", F.lit("version").alias("section"), "position", F.concat_ws(" ", "tool_name", "version").alias("item"))

    sections = cve_sec.unionByName(tool_sec).unionByName(v_sec)
    return req.join(sections, "term").select("request_id", "section", "position", "item")


def daily_report(release_rows: DataFrame, cve_rows: DataFrame, as_of_ts: Column, as_of_date: Column) -> DataFrame:
    new_releases = release_rows.agg(
        F.count_if((F.col("release_date") >= F.date_sub(as_of_date, 1)) & (F.col("release_date") < as_of_date)).alias("n")
    ).select(F.lit("new_releases").alias("metric"), F.lit(None).cast("string").alias("severity"), F.col("n").cast("bigint").alias("n"))
    recent = cve_rows.filter((F.col("published_at") >= as_of_ts - F.expr("INTERVAL 24 HOURS")) & (F.col("published_at") < as_of_ts))
    new_cves = recent.groupBy("severity").agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
        F.lit("new_cves").alias("metric"), "severity", "n"
    )
    return new_releases.unionByName(new_cves)


def critical_last_24h(cve_rows: DataFrame, as_of_ts: Column, top: int = 20) -> DataFrame:
    cand = cve_rows.filter(
        F.col("severity").isin("Critical", "High")
        & (F.col("published_at") >= as_of_ts - F.expr("INTERVAL 24 HOURS")) & (F.col("published_at") < as_of_ts)
    )
    order = [F.col("cvss_score").desc_nulls_last(), F.col("cve_id"), F.col("tool_name")]
    first = cand.orderBy(*order).limit(top)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cve_id", "tool_name", "severity", "cvss_score", "published_at",
    )


def breaking_recent(sectioned: DataFrame, ranked: DataFrame, overall: int = 20, per_tool: int = 5) -> DataFrame:
    rel = sectioned.filter(F.size("breaking_changes") > 0).select(
        "tool_name", "version", "release_date", F.size("breaking_changes").cast("bigint").alias("n_breaking")
    ).join(ranked.select("tool_name", "version", "key"), ["tool_name", "version"])
    order = [F.col("release_date").desc_nulls_last(), F.col("tool_name"), F.col("key").desc(), F.col("version").desc()]
    tool_ranked = rel.withColumn("tool_rank", F.row_number().over(Window.partitionBy("tool_name").orderBy(*order)).cast("int"))
    j = global_position(tool_ranked, order, name="global_rank")
    keep = (F.col("global_rank") <= overall) | (F.col("tool_rank") <= per_tool)
    return j.filter(keep).select("tool_name", "version", "release_date", "n_breaking", "global_rank", "tool_rank")


def changes_by_category(classified: DataFrame) -> DataFrame:
    return classified.groupBy("tool_name", "category").agg(
        F.max("impact").alias("impact"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if("action_required").cast("bigint").alias("n_action"),
    )


def sorted_by(df: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """A user-chosen sort: strings compare case-insensitively, nulls last both ways, the
    remaining columns break ties so the order is total."""
    dtype = dict(df.dtypes)[column]
    key = F.lower(F.col(column)) if dtype == "string" else F.col(column)
    first = key.desc_nulls_last() if descending else key.asc_nulls_last()
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c != column and not dict(df.dtypes)[c].startswith(("array", "map", "struct"))]
    return global_position(df, [first, *rest])


def page_meta(df: DataFrame, page_size: int, page: int) -> DataFrame:
    """Paging totals of a result: total rows, pages, and whether the page has a next or
    previous page (one aggregate)."""
    total = df.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    pages = F.greatest(F.ceil(F.col("total") / F.lit(page_size)), F.lit(1)).cast("bigint")
    return total.select(
        "total", pages.alias("pages"), F.lit(page).alias("page"), F.lit(page_size).alias("page_size"),
        (F.lit(page) < pages).alias("has_next"), (F.lit(page) > 1).alias("has_prev"),
    )


def stack_matrix(compared: DataFrame) -> DataFrame:
    """The stack comparison transposed to (request_id, metric, tool_name, value): one row
    per compared tool and metric, ready to be laid out with tools as columns."""
    metrics = ["latest_version", "lifecycle_status", "cve_risk", "eol_date", "license",
               "critical_cves", "high_cves", "total_cves", "java_requirement"]
    as_text = compared.select("request_id", "tool_name", *[F.col(m).cast("string").alias(m) for m in metrics])
    return as_text.unpivot(["request_id", "tool_name"], metrics, "metric", "value").select(
        "request_id", "metric", "tool_name", "value"
    )
