"""CVE landing → silver CVEs.

Landed vulnerability documents are deduplicated per CVE id (newest crawl wins), parsed
once with a declared schema and flattened with array expressions. Affected entries are
matched to catalog products by name/alias (an equi-join on an alias index) and by alias
mentions in the description (``operators.search.substring_matches``: a size-checked
broadcast of the aliases, or an n-gram anchored join verified with ``instr``). Ranges are built per
(CVE, product) and expanded to concrete release versions with the rank-interval join of
``riskloom.operators.version_ranges``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions import payloads as P
from riskloom.functions.version import version_key
from riskloom.operators.search import substring_matches
from riskloom.operators.version_ranges import expand_ranges
from riskloom.operators.version_sweeps import covered_counts

RANGE_TYPE = "array<struct<from_version:string,to_version:string,from_inclusive:boolean,to_inclusive:boolean>>"


def parsed_documents(landing: DataFrame) -> DataFrame:
    """(crawled_at, raw_json, doc, cve_id) of the landed documents that name a CVE."""
    return landing.filter(P.is_json_object("raw_json")).select(
        "crawled_at", "raw_json", P.parse("raw_json", P.CVE_DOCUMENT).alias("doc")
    ).withColumn("cve_id", F.col("doc.cveMetadata.cveId")).filter(F.col("cve_id").isNotNull() & (F.col("cve_id") != ""))


def latest_documents(landing: DataFrame) -> DataFrame:
    """Per document id, the landing row with the latest crawl (then greatest raw_json).

    Documents are parsed before the deduplicating shuffle and the parsed struct travels
    with the winner, so every consumer of the documents (flattening, product matching,
    ranges, description search) reuses the same exchange instead of re-reading and
    re-parsing the landing table.
    """
    best = parsed_documents(landing).groupBy("cve_id").agg(F.max(F.struct("crawled_at", "raw_json", "doc")).alias("w"))
    return best.select("cve_id", F.col("w.crawled_at").alias("crawled_at"), F.col("w.doc").alias("doc"))


METRIC_ARRAY = (
    "array<struct<cvssV3_1:struct<baseScore:double,baseSeverity:string>,"
    "cvssV3_0:struct<baseScore:double,baseSeverity:string>,"
    "cvssV2:struct<baseScore:double,baseSeverity:string>,"
    "cvssV4_0:struct<baseScore:double,baseSeverity:string>>>"
)


def english_description(doc) -> F.Column:
    descs = doc["containers"]["cna"]["descriptions"]
    english = F.filter(F.coalesce(descs, F.array().cast("array<struct<lang:string,value:string>>")), lambda d: d["lang"] == "en")
    return F.get(english, 0)["value"]


def flatten_documents(docs: DataFrame) -> DataFrame:
    """One typed row per CVE id (see ``cve_flatten``)."""
    doc = F.col("doc")
    cna = doc["containers"]["cna"]
    empty_metrics = F.array().cast(METRIC_ARRAY)
    metrics = F.concat(
        F.coalesce(cna["metrics"], empty_metrics),
        F.flatten(F.transform(
            F.coalesce(doc["containers"]["adp"], F.array().cast("array<struct<metrics:" + METRIC_ARRAY + ">>")),
            lambda a: F.coalesce(a["metrics"], empty_metrics),
        )),
    )
    chosen = F.transform(metrics, lambda m: F.coalesce(m["cvssV3_1"], m["cvssV3_0"], m["cvssV2"], m["cvssV4_0"]))
    scored = F.filter(chosen, lambda s: s["baseScore"].isNotNull())
    first = F.get(scored, 0)
    sev = first["baseSeverity"]
    en = english_description(doc)
    problem_types = F.coalesce(cna["problemTypes"], F.array().cast("array<struct<descriptions:array<struct<cweId:string>>>>"))
    cwe = F.filter(
        F.flatten(F.transform(
            problem_types,
            lambda p: F.transform(F.coalesce(p["descriptions"], F.array().cast("array<struct<cweId:string>>")), lambda d: d["cweId"]),
        )),
        lambda x: x.isNotNull(),
    )
    refs = F.filter(
        F.transform(F.coalesce(cna["references"], F.array().cast("array<struct<url:string>>")), lambda r: r["url"]),
        lambda x: x.isNotNull(),
    )
    return docs.select(
        "cve_id",
        F.when(sev.isNotNull() & (sev != ""), P.initcap_first(sev)).otherwise(F.lit("Low")).alias("severity"),
        first["baseScore"].alias("cvss_score"),
        F.coalesce(F.substring(en, 1, 4000), F.lit("")).alias("description"),
        cwe.alias("cwe"),
        refs.alias("refs"),
        P.parse_iso_timestamp(doc["cveMetadata"]["datePublished"]).alias("published_at"),
        P.parse_iso_timestamp(doc["cveMetadata"]["dateUpdated"]).alias("updated_at"),
        "crawled_at",
    )


def cve_revisions(landing: DataFrame) -> DataFrame:
    """Which severity and score each CVE had from when to when, from all its crawls.

    Only the rating of each crawl is sorted, not its document. Crawls that repeat the rating
    before them belong to its revision.
    """
    parsed = parsed_documents(landing).groupBy("cve_id", "crawled_at").agg(F.max(F.struct("raw_json", "doc"))["doc"].alias("doc"))
    rated = flatten_documents(parsed).select("cve_id", "crawled_at", F.struct("severity", "cvss_score").alias("rating"))
    in_time = Window.partitionBy("cve_id").orderBy("crawled_at")
    begins = ~F.col("rating").eqNullSafe(F.lag("rating").over(in_time))
    numbered = rated.withColumn("begins", begins.cast("int")).withColumn("revision", F.sum("begins").over(in_time).cast("int"))
    revisions = numbered.groupBy("cve_id", "revision").agg(F.any_value("rating").alias("rating"), F.min("crawled_at").alias("valid_from"), F.count(F.lit(1)).alias("n_crawls"))
    return revisions.select(
        "cve_id", "revision", "rating.severity", "rating.cvss_score", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("cve_id").orderBy("revision")).alias("valid_to"), "n_crawls",
    )


def affected_entries(docs: DataFrame) -> DataFrame:
    """(cve_id, entry_index, product, versions) for every affected entry."""
    return docs.select(
        "cve_id", F.posexplode(F.col("doc")["containers"]["cna"]["affected"]).alias("entry_index", "e")
    ).select("cve_id", F.col("entry_index").cast("int").alias("entry_index"), F.col("e.product").alias("product"), F.col("e.versions").alias("versions"))


def alias_index(catalog: DataFrame) -> DataFrame:
    """(name, tool_name): every product id and lower-cased alias pointing to its product."""
    ids = catalog.select(F.col("product_id").alias("name"), F.col("product_id").alias("tool_name"))
    aliases = catalog.select(F.explode(F.coalesce("aliases", F.array().cast("array<string>"))).alias("a"), F.col("product_id").alias("tool_name")).select(
        F.lower("a").alias("name"), "tool_name"
    )
    return ids.unionByName(aliases).filter(F.col("name").isNotNull()).distinct()


def description_mentions(docs: DataFrame, catalog: DataFrame, doc_bound: int | None = None) -> DataFrame:
    """(cve_id, tool_name) where a non-empty lower-cased alias occurs in the lower-cased
    English description (a substring search of all aliases over all descriptions).
    ``doc_bound`` bounds the number of documents (the landing row count)."""
    aliases = (
        catalog.select(F.col("product_id").alias("tool_name"), F.explode(F.coalesce("aliases", F.array().cast("array<string>"))).alias("a"))
        .select("tool_name", F.lower("a").alias("term"))
        .filter(F.col("term").isNotNull() & (F.col("term") != ""))
        .distinct()
    )
    text = docs.select("cve_id", F.lower(english_description(F.col("doc"))).alias("text"))
    hits = substring_matches(aliases.select("term"), text, ["cve_id"], text_count=doc_bound)
    return hits.join(aliases, "term").select("cve_id", "tool_name").distinct()


def product_matches(docs: DataFrame, catalog: DataFrame, doc_bound: int | None = None) -> DataFrame:
    """(cve_id, tool_name, entry_index, rule) for every affected entry and product."""
    entries = affected_entries(docs)
    by_name = (
        entries.select("cve_id", "entry_index", F.lower("product").alias("name"))
        .join(alias_index(catalog), "name")
        .select("cve_id", "tool_name", "entry_index")
        .distinct()
    )
    mentioned = description_mentions(docs, catalog, doc_bound)
    by_description = (
        entries.select("cve_id", "entry_index")
        .join(mentioned, "cve_id")
        .join(by_name, ["cve_id", "tool_name", "entry_index"], "left_anti")
    )
    return by_name.withColumn("rule", F.lit("product")).unionByName(
        by_description.select("cve_id", "tool_name", "entry_index").withColumn("rule", F.lit("description"))
    )


def affected_ranges(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """(cve_id, tool_name, affected_ranges, fixed_in_version) per matched product."""
    entries = affected_entries(docs).select("cve_id", "entry_index", "versions")
    ranges = matches.select("cve_id", "tool_name", "entry_index").join(entries, ["cve_id", "entry_index"])

    def to_range(v):
        frm = F.when(~v["version"].isin("n/a", "unspecified"), v["version"])
        to = F.coalesce(v["lessThan"], v["lessThanOrEqual"], frm)
        incl = F.when(v["lessThan"].isNotNull(), F.lit(False)).otherwise(F.lit(True))
        return F.struct(
            frm.alias("from_version"), to.alias("to_version"),
            F.lit(True).alias("from_inclusive"), incl.alias("to_inclusive"),
        )

    per_entry = ranges.select(
        "cve_id", "tool_name", "entry_index",
        F.filter(
            F.transform(
                F.filter(
                    F.coalesce("versions", F.array().cast(F.ArrayType(P.AFFECTED_VERSION))),
                    lambda v: F.coalesce(v["status"], F.lit("affected")) == "affected",
                ),
                to_range,
            ),
            lambda r: r["from_version"].isNotNull() | r["to_version"].isNotNull(),
        ).alias("ranges"),
    )
    grouped = per_entry.groupBy("cve_id", "tool_name").agg(
        F.array_sort(F.collect_list(F.struct("entry_index", "ranges"))).alias("parts")
    )
    all_ranges = F.flatten(F.transform("parts", lambda p: p["ranges"]))
    with_ranges = grouped.select("cve_id", "tool_name", all_ranges.cast(RANGE_TYPE).alias("affected_ranges"))
    exclusive_ends = F.filter("affected_ranges", lambda r: ~r["to_inclusive"])
    fixed = F.array_max(F.transform(exclusive_ends, lambda r: F.struct(version_key(r["to_version"]).alias("k"), r["to_version"].alias("v"))))
    return with_ranges.withColumn("fixed_in_version", fixed["v"])


def cve_rows(flat: DataFrame, ranges: DataFrame) -> DataFrame:
    return ranges.join(flat.select("cve_id", "severity", "cvss_score", "description", "published_at"), "cve_id").select(
        "cve_id", "tool_name", "severity", "cvss_score", "description", "published_at", "fixed_in_version", "affected_ranges"
    )


def range_rows(rows: DataFrame) -> DataFrame:
    """(cve_id, tool, from_version, to_version, to_inclusive): one row per range."""
    return rows.select(
        "cve_id", F.col("tool_name").alias("tool"), F.explode("affected_ranges").alias("r")
    ).select("cve_id", "tool", "r.from_version", "r.to_version", "r.to_inclusive")


def affected_release_versions(rows: DataFrame, ranked_versions: DataFrame) -> DataFrame:
    """(cve_id, tool_name, version): known release versions inside any range of a CVE row."""
    points = ranked_versions.select(F.col("tool_name").alias("tool"), "version")
    out = expand_ranges(range_rows(rows), points, ["cve_id"])
    return out.select("cve_id", F.col("tool").alias("tool_name"), "version")


def with_affected_versions(rows: DataFrame, ranked_versions: DataFrame) -> DataFrame:
    """CVE rows with the known releases that each affects, as a sorted list; null when there are none."""
    versions = affected_release_versions(rows, ranked_versions).groupBy("cve_id", "tool_name").agg(F.array_sort(F.collect_list("version")).alias("affected_versions"))
    return rows.join(versions, ["cve_id", "tool_name"], "left")


def cve_counts(rows: DataFrame, versions: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """(tool_name, version, ...): for each of the versions, how many CVE rows that meet a condition affect it."""
    owners = rows.withColumnsRenamed({"tool_name": "tool", "affected_ranges": "ranges"})
    points = versions.select(F.col("tool_name").alias("tool"), "version")
    return covered_counts(owners, points, counts).withColumnRenamed("tool", "tool_name")


def score_updates(responses: DataFrame) -> DataFrame:
    """(cve_id, score, sev) from the newest score-lookup response of each id."""
    best = responses.groupBy("cve_id").agg(F.max(F.struct("fetched_at", "response_json")).alias("w"))
    r = P.parse(F.col("w.response_json"), P.SCORE_RESPONSE)
    m = F.get(r["vulnerabilities"], 0)["cve"]["metrics"]
    pick = F.coalesce(F.get(m["cvssMetricV31"], 0), F.get(m["cvssMetricV30"], 0), F.get(m["cvssMetricV2"], 0))
    sev = F.coalesce(pick["cvssData"]["baseSeverity"], pick["baseSeverity"])
    return best.select(
        "cve_id", pick["cvssData"]["baseScore"].alias("score"), P.initcap_first(sev).alias("sev")
    ).filter(F.col("score").isNotNull())


def enrich_scores(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Update-only merge of landed scores into CVE rows, matching on cve_id only."""
    upd = score_updates(responses)
    j = rows.join(upd, "cve_id", "left")
    return j.select(
        *[c for c in rows.columns if c not in ("cvss_score", "severity")],
        F.coalesce("score", "cvss_score").alias("cvss_score"),
        F.when(F.col("score").isNotNull() & F.col("sev").isNotNull(), F.col("sev")).otherwise(F.col("severity")).alias("severity"),
    )


class CveBuild:
    """The CVE job's intermediate tables over one set of landing rows."""

    def __init__(self, landing: DataFrame, catalog: DataFrame):
        self.landing = landing
        self.catalog = catalog

    @cached_property
    def docs(self) -> DataFrame:
        return latest_documents(self.landing)

    @cached_property
    def flat(self) -> DataFrame:
        return flatten_documents(self.docs)

    @cached_property
    def matches(self) -> DataFrame:
        # The landing row count bounds the documents (a metadata read for parquet).
        return product_matches(self.docs, self.catalog, self.landing.count())

    @cached_property
    def ranges(self) -> DataFrame:
        return affected_ranges(self.docs, self.matches)

    @cached_property
    def rows(self) -> DataFrame:
        return cve_rows(self.flat, self.ranges)
