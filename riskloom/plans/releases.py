"""Release landing → silver releases.

The landing table is an append log of crawled payloads. Each payload yields release
objects (a github/docs payload: its top-level release plus every element of its nested
``releases`` list; a tracker payload: one release carrying issues). Objects are
normalised, invalid ones are quarantined, and the newest crawl of each
(tool, version) becomes the current silver row.

Deduplication is a grouped ``max`` over a struct whose leading fields are the winner
order, so Spark combines map-side before the shuffle: a key crawled thousands of times
costs one partial aggregate per task, not a hot partition.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions import payloads as P
from riskloom.functions import text as X
from riskloom.functions.version import normalize_tag, version_key

RELEASE_ROW_COLUMNS = [
    "tool_name", "version", "release_date", "body", "source_url", "source_type", "crawled_at", "n_issues",
]


def parse_landing(landing: DataFrame) -> DataFrame:
    """Landing rows with ``is_object`` and the parsed payload ``p``."""
    return landing.withColumn("is_object", P.is_json_object("raw_json")).withColumn(
        "p", P.parse("raw_json", P.RELEASE_PAYLOAD)
    )


def release_objects(parsed: DataFrame) -> DataFrame:
    """One row per release object of every landing row whose payload is a JSON object.

    Columns: tool_name, source_type, crawled_at, landing_source_url, nested, obj_pos,
    raw_version, body, published_at, html_url, issues, is_tracker, tracker_json (a tracker's payload).
    """
    p = F.col("p")
    is_tracker = F.col("source_type") == "jira"

    def obj(tag, body, published, html, nested, issues):
        return F.struct(
            tag.alias("raw_version"), body.alias("body"), published.alias("published_at"),
            html.alias("html_url"), F.lit(nested).alias("nested"), issues.alias("issues"),
        )

    no_issues = F.lit(None).cast(P.RELEASE_PAYLOAD["issues"].dataType)
    none = F.lit(None).cast("string")
    docs_objects = F.concat(
        F.array(obj(p["tag_name"], p["body"], p["published_at"], p["html_url"], False, no_issues)),
        F.transform(
            F.coalesce(p["releases"], F.array().cast(P.RELEASE_PAYLOAD["releases"].dataType)),
            lambda r: obj(r["tag_name"], r["body"], r["published_at"], r["html_url"], True, no_issues),
        ),
    )
    tracker_objects = F.array(obj(p["version"], none, none, none, False, p["issues"]))
    objects = F.when(is_tracker, tracker_objects).otherwise(docs_objects)
    return (
        parsed.filter(F.col("is_object"))
        .select(
            "tool_name", "source_type", "crawled_at",
            F.col("source_url").alias("landing_source_url"),
            is_tracker.alias("is_tracker"),
            F.when(is_tracker, F.col("raw_json")).alias("tracker_json"),
            F.posexplode(objects).alias("obj_pos", "o"),
        )
        .select(
            "tool_name", "source_type", "crawled_at", "landing_source_url", "is_tracker", "tracker_json", "obj_pos",
            "o.nested", "o.raw_version", "o.body", "o.published_at", "o.html_url", "o.issues",
        )
    )


def normalized_objects(objects: DataFrame) -> DataFrame:
    """Release objects with ``version`` (null when invalid) and rejection ``reason``."""
    n = normalize_tag("raw_version")
    return objects.withColumn("version", n["version"]).withColumn("reason", n["reason"])


def version_normalization(normalized: DataFrame) -> DataFrame:
    return normalized.select(
        "tool_name", "source_type", "crawled_at", "nested", "raw_version", "version", "reason"
    )


def _source_url(html_url, landing_url):
    return F.coalesce(P.null_if_blank(html_url), P.null_if_blank(landing_url))


def release_winners(normalized: DataFrame) -> DataFrame:
    """(tool_name, version, w): the winning object of each key as an orderable struct.

    ``max`` over these structs is associative, so winners of separate batches can be
    merged later with the same ``max`` and give the same result as one pass.
    """
    valid = normalized.filter(F.col("reason").isNull())
    winner = F.struct(
        F.col("crawled_at").alias("crawled_at"),
        (~F.col("nested")).alias("top_level"),
        F.coalesce(F.length("body"), F.lit(-1)).alias("body_len"),
        F.col("body").alias("body"),
        F.col("published_at").alias("published_at"),
        F.col("html_url").alias("html_url"),
        F.col("landing_source_url").alias("landing_source_url"),
        F.col("source_type").alias("source_type"),
        F.col("is_tracker").alias("is_tracker"),
        F.coalesce(F.size("issues"), F.lit(0)).alias("n_issues_raw"),
        F.col("tracker_json").alias("tracker_json"),
        F.col("issues").alias("issues"),
    )
    return valid.groupBy("tool_name", "version").agg(F.max(winner).alias("w"))


def merge_winners(*parts: DataFrame) -> DataFrame:
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("tool_name", "version").agg(F.max("w").alias("w"))


def rows_from_winners(winners: DataFrame) -> DataFrame:
    w = F.col("w")
    return winners.select(
        "tool_name",
        "version",
        F.when(~w["is_tracker"], F.to_date(P.parse_iso_timestamp(w["published_at"]))).alias("release_date"),
        F.when(~w["is_tracker"], w["body"]).alias("body"),
        _source_url(w["html_url"], w["landing_source_url"]).alias("source_url"),
        w["source_type"].alias("source_type"),
        w["crawled_at"].alias("crawled_at"),
        F.when(w["is_tracker"], F.greatest(w["n_issues_raw"], F.lit(0))).otherwise(F.lit(0)).cast("int").alias("n_issues"),
        w["is_tracker"].alias("is_tracker"),
        w["issues"].alias("issues"),
    )


def release_rows(normalized: DataFrame) -> DataFrame:
    """One current row per (tool_name, version): newest crawl, then a top-level object
    before a nested one, then the longer body, then the greater body; ties go by the other
    fields, then by the number of issues and the payload."""
    return rows_from_winners(release_winners(normalized))


def release_rejects(parsed: DataFrame, normalized: DataFrame) -> DataFrame:
    """Rejected release objects plus landing rows whose payload is not a JSON object."""
    bad_objects = normalized.filter(F.col("reason").isNotNull()).select(
        "tool_name",
        "raw_version",
        F.col("reason").alias("rejection_reason"),
        _source_url(F.col("html_url"), F.col("landing_source_url")).alias("source_url"),
        "crawled_at",
    )
    malformed = parsed.filter(~F.col("is_object")).select(
        "tool_name",
        F.col("version").alias("raw_version"),
        F.lit("Malformed JSON").alias("rejection_reason"),
        P.null_if_blank(F.col("source_url")).alias("source_url"),
        "crawled_at",
    )
    return bad_objects.unionByName(malformed)


def with_sections(rows: DataFrame) -> DataFrame:
    """Adds breaking_changes and deprecated_apis item lists extracted from the body."""
    return X.with_section_items(
        rows, "body", {"breaking_changes": X.BREAKING_HEADING, "deprecated_apis": X.DEPRECATED_HEADING}
    )


def breaking_sections(sectioned: DataFrame) -> DataFrame:
    return sectioned.select("tool_name", "version", "breaking_changes", "deprecated_apis")


def classify_changes(sectioned: DataFrame) -> DataFrame:
    """One row per breaking-change item with its category, impact and action flag."""
    return (
        sectioned.select("tool_name", "version", F.posexplode("breaking_changes").alias("position", "text"))
        .withColumn("c", X.classify_change(F.col("text")))
        .select(
            "tool_name", "version", F.col("position").cast("int").alias("position"), "text",
            "c.category", "c.impact", "c.action_required",
        )
    )


def with_issue_list(rows: DataFrame, out: str = "issue_list") -> DataFrame:
    """Adds the issues of each current release row: tracker issues, or note bullets
    under headings."""
    tracker = F.transform(
        F.coalesce(F.col("issues"), F.array().cast(P.RELEASE_PAYLOAD["issues"].dataType)),
        lambda i: F.struct(
            i["id"].alias("issue_id"),
            F.when(i["type"] == "New Feature", F.lit("Feature"))
            .when(i["type"] == "Bug", F.lit("Bug"))
            .otherwise(F.lit("Improvement")).alias("type"),
            i["summary"].alias("title"),
            i["url"].alias("url"),
        ),
    )
    notes = F.transform(
        F.col("_notes"),
        lambda n: F.struct(
            F.lit("").alias("issue_id"), n["type"].alias("type"), n["title"].alias("title"),
            F.lit(None).cast("string").alias("url"),
        ),
    )
    with_notes = X.with_note_issues(rows, "body", "_notes")
    return with_notes.withColumn(out, F.when(F.col("is_tracker"), tracker).otherwise(notes)).drop("_notes")


def release_issues(rows: DataFrame) -> DataFrame:
    return (
        with_issue_list(rows)
        .select("tool_name", "version", F.posexplode("issue_list").alias("position", "i"))
        .select(
            "tool_name", "version", F.col("position").cast("int").alias("position"),
            "i.issue_id", "i.type", "i.title", "i.url",
        )
    )


def silver_releases(rows: DataFrame) -> DataFrame:
    """The silver release table: current rows with sections, issues and classified changes."""
    sectioned = with_issue_list(with_sections(rows), "issue_list")
    return sectioned.select(
        "tool_name", "version", "release_date", "source_url", "source_type", "crawled_at",
        F.col("issue_list").alias("issues"),
        "breaking_changes",
        F.transform(
            F.transform("breaking_changes", lambda t: F.struct(t.alias("text"), X.classify_change(t).alias("c"))),
            lambda e: F.struct(
                e["text"].alias("text"), e["c"]["category"].alias("category"),
                e["c"]["impact"].alias("impact"), e["c"]["action_required"].alias("action_required"),
            ),
        ).alias("breaking_changes_enriched"),
        "deprecated_apis",
    )


PREVIEWED = ["breaking_changes", "breaking_changes_enriched", "deprecated_apis", "issues", "release_date"]


def reprocess_preview(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """(tool_name, version, changed): the silver columns that a rebuild would change, for every
    release it would change. Both inputs are release rows; sections and issues are only worked
    out where the rows they come from differ."""
    sources = ["release_date", "body", "is_tracker", "issues"]
    both = kept.select("tool_name", "version", F.struct(*kept.columns).alias("old")).join(
        rebuilt.select("tool_name", "version", F.struct(*kept.columns).alias("new")), ["tool_name", "version"]
    )
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in sources])
    differing = both.filter(~same)
    old, new = (
        silver_releases(differing.select(f"{side}.*")).select("tool_name", "version", F.struct(*PREVIEWED).alias(side)) for side in ("old", "new")
    )
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in PREVIEWED]))
    return old.join(new, ["tool_name", "version"]).select("tool_name", "version", changed.alias("changed")).filter(F.size("changed") > 0)


def duplicate_keys_report(normalized: DataFrame, top: int = 5) -> DataFrame:
    """The most repeated (tool, normalised version) keys among valid release objects."""
    counts = (
        normalized.filter(F.col("reason").isNull())
        .groupBy("tool_name", "version").count()
        .filter(F.col("count") > 1)
    )
    order = [F.col("count").desc(), F.col("tool_name"), F.col("version")]
    top_keys = counts.orderBy(*order).limit(top)
    return top_keys.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "tool_name", "version", F.col("count").alias("n"),
    )


def run_stats(parsed: DataFrame, normalized: DataFrame) -> DataFrame:
    """Counts of one run over the given landing rows, in a single aggregate per input."""
    landing_counts = parsed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~F.col("is_object")).alias("malformed"),
    )
    object_counts = normalized.agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_objects"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.struct("tool_name", "version"))).alias("upserted"),
    )
    # The two one-row aggregates are stacked and folded into one row (no join needed).
    both = landing_counts.unionByName(object_counts, allowMissingColumns=True)
    folded = both.agg(*[F.max(c).alias(c) for c in both.columns])
    return folded.select(
        "rows_read", "malformed", "objects", "valid",
        (F.col("rejected_objects") + F.col("malformed")).alias("rejected"),
        "upserted",
    )


def semver_ranked(rows: DataFrame) -> DataFrame:
    """(tool_name, version, key, rank): every current version ranked within its tool."""
    keyed = rows.select("tool_name", "version").withColumn("key", version_key("version"))
    w = Window.partitionBy("tool_name").orderBy("key", "version")
    return keyed.withColumn("rank", F.row_number().over(w).cast("int"))


class ReleaseBuild:
    """The release job's intermediate tables over one set of landing rows."""

    def __init__(self, landing: DataFrame):
        self.landing = landing

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_landing(self.landing)

    @cached_property
    def normalized(self) -> DataFrame:
        return normalized_objects(release_objects(self.parsed))

    @cached_property
    def rows(self) -> DataFrame:
        return release_rows(self.normalized)

    @cached_property
    def sectioned(self) -> DataFrame:
        return with_sections(self.rows)

    @cached_property
    def rejects(self) -> DataFrame:
        return release_rejects(self.parsed, self.normalized)

    @cached_property
    def silver(self) -> DataFrame:
        return silver_releases(self.rows)
