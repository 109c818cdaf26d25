"""Release-note text jobs as native array expressions.

A Markdown body is split into lines once and every rule below is evaluated with Spark
higher-order functions (``transform``, ``filter``, ``exists``) inside the row, so a
release never leaves the map stage and no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.version import strip_ws

# Heading texts that open a breaking-change section.
BREAKING_HEADING = (
    r"(?i)(breaking\s+changes?|incompatible\s+changes?|migration\s+guide"
    r"|backwards?\s*incompatible|api\s+changes?)"
)
# Heading texts that open a deprecated-API section.
DEPRECATED_HEADING = r"(?i)(deprecated?\s*(apis?|features?|methods?)?|deprecations?)"

_HEADING = r"^(#{1,6})\s+(.*)$"
_ITEM_MARKER = r"^([-*+] |\d+\. )"

# Breaking-change categories in priority order with their keywords; the first category
# having a keyword as a substring of the lower-cased text wins.
CHANGE_CATEGORIES = [
    ("REMOVAL", ["removed", "deleted", "dropped", "no longer supported", "deprecated and removed"]),
    ("SECURITY", ["security", "authentication", "authorization", "ssl", "tls", "credential", "permission"]),
    ("API_CHANGE", ["api", "method", "function", "endpoint", "interface", "signature", "parameter", "return type"]),
    ("DEPENDENCY_CHANGE", ["requires", "dependency", "upgrade", "minimum version", "java", "scala", "python"]),
    ("CONFIG_CHANGE", ["configuration", "config", "property", "setting", "default value", "parameter value"]),
    ("BEHAVIOR_CHANGE", ["behavior", "behaviour", "semantic", "no longer", "now returns", "changed to"]),
]
# Impact of each category (anything else is Low).
CATEGORY_IMPACT = {
    "REMOVAL": "High", "SECURITY": "High",
    "API_CHANGE": "Medium", "DEPENDENCY_CHANGE": "Medium",
    "CONFIG_CHANGE": "Low", "BEHAVIOR_CHANGE": "Low", "UNCATEGORIZED": "Low",
}

# Configuration sentences in release notes (case-insensitive, all non-overlapping
# matches): a changed default, a new parameter with its default, a deprecation.
CONFIG_CHANGED_DEFAULT = r"The default value of `?([^`\s]+)`? has changed from `?([^`\s]+)`? to `?([^`\s]+)`?"
CONFIG_NEW_PARAM = r"New configuration:\s*`?([^`\s]+)`?\s*\(default:\s*`?([^`\s\)]+)`?\)"
CONFIG_DEPRECATED = r"Deprecated:\s*`?([^`\s]+)`?\s*will be removed"


def body_lines(body: Column) -> Column:
    """Lines of a body with one trailing carriage return dropped; empty for null."""
    return F.transform(
        F.split(F.coalesce(body, F.lit("")), "\n"), lambda line: F.regexp_replace(line, "\r$", "")
    )


def line_info(lines: Column) -> Column:
    """Per line: index, heading level (0 when not a heading), heading text, trimmed text."""
    return F.transform(
        lines,
        lambda line, i: F.struct(
            i.alias("i"),
            F.when(line.rlike(_HEADING), F.length(F.regexp_extract(line, _HEADING, 1))).otherwise(F.lit(0)).alias("level"),
            F.regexp_extract(line, _HEADING, 2).alias("htext"),
            strip_ws(line).alias("t"),
        ),
    )


def _append(items: Column, x: Column) -> Column:
    return F.concat(items, F.array(x))


def _extend_last(items: Column, t: Column) -> Column:
    return F.concat(
        F.slice(items, 1, F.size(items) - 1),
        F.array(F.concat_ws(" ", F.try_element_at(items, F.lit(-1)), t)),
    )


def section_items_fold(info: Column, patterns: list[str]) -> Column:
    """One pass over the lines collecting the items of every pattern's sections.

    Returns struct(it0, it1, ...) with one item list per pattern. Per pattern the state
    is (inside a section, its heading level, items): a heading of the same or a lower
    level number closes the section, and a heading matching the pattern opens one when
    none is open; deeper headings are skipped. Inside a section a bullet (``-``, ``*``,
    ``+``) or numbered line starts an item and other non-blank lines extend the last
    item, or start the first one. Each line is read once, so the cost is linear in the body (plus the item
    copies of the array appends).
    """
    init = F.struct(*[
        c for i in range(len(patterns)) for c in (
            F.lit(False).alias(f"in{i}"), F.lit(0).alias(f"lv{i}"), F.array().cast("array<string>").alias(f"it{i}"),
        )
    ])

    def step(acc, x):
        is_heading = x["level"] > 0
        is_start = x["t"].rlike(_ITEM_MARKER)
        fields = []
        for i, pattern in enumerate(patterns):
            inside, level, items = acc[f"in{i}"], acc[f"lv{i}"], acc[f"it{i}"]
            stays = inside & (x["level"] > level)
            opens = ~stays & x["htext"].rlike(pattern)
            new_inside = F.when(is_heading, stays | opens).otherwise(inside)
            new_level = F.when(is_heading & opens, x["level"]).otherwise(level)
            text_line = ~is_heading & inside & (x["t"] != "") & ~x["t"].startswith("#")
            new_items = (
                F.when(text_line & (is_start | (F.size(items) == 0)), _append(items, strip_ws(F.regexp_replace(x["t"], _ITEM_MARKER, ""))))
                .when(text_line, _extend_last(items, x["t"]))
                .otherwise(items)
            )
            fields += [new_inside.alias(f"in{i}"), new_level.alias(f"lv{i}"), new_items.alias(f"it{i}")]
        return F.struct(*fields)

    return F.aggregate(info, init, step)


def with_section_items(df, body_col: str, outputs: dict[str, str]):
    """Adds one item-list column per heading pattern (``{column: pattern}``)."""
    names = list(outputs)
    folded = section_items_fold(line_info(body_lines(F.col(body_col))), [outputs[n] for n in names])
    df = df.withColumn("_sections", folded)
    for i, name in enumerate(names):
        df = df.withColumn(name, F.col("_sections")[f"it{i}"])
    return df.drop("_sections")


def note_issues_fold(lines: Column) -> Column:
    """Bullets (``- `` / ``* ``) of release notes as struct(type, title), typed by the
    last heading before them, in one pass over the lines.

    Lines are trimmed; a line starting with ``#`` is a heading whose text (hashes and
    spaces removed, 50 characters) becomes the category, ``General`` before any heading.
    """
    item_type = "array<struct<type:string,title:string>>"
    init = F.struct(F.lit("General").alias("cat"), F.array().cast(item_type).alias("items"))

    def step(acc, line):
        t = strip_ws(line)
        title = strip_ws(F.substring(t, 3, 1 << 30))
        is_heading = t.startswith("#")
        is_item = (t.startswith("- ") | t.startswith("* ")) & (title != "")
        cat = F.when(is_heading, F.substring(strip_ws(F.regexp_replace(t, "^#+", "")), 1, 50)).otherwise(acc["cat"])
        items = F.when(
            ~is_heading & is_item,
            _append(acc["items"], F.struct(acc["cat"].alias("type"), F.substring(title, 1, 255).alias("title"))),
        ).otherwise(acc["items"])
        return F.struct(cat.alias("cat"), items.alias("items"))

    return F.aggregate(lines, init, step)["items"]


def with_note_issues(df, body_col: str, out: str):
    """Adds ``out``: the note bullets of ``body_col`` as struct(type, title)."""
    return df.withColumn(out, note_issues_fold(body_lines(F.col(body_col))))


def classify_change(text: Column) -> Column:
    """struct(category, impact, action_required) of one breaking-change item."""
    t = F.lower(F.coalesce(text, F.lit("")))
    category = None
    for name, keywords in CHANGE_CATEGORIES:
        cond = None
        for kw in keywords:
            c = t.contains(kw)
            cond = c if cond is None else (cond | c)
        category = F.when(cond, F.lit(name)) if category is None else category.when(cond, F.lit(name))
    category = category.otherwise(F.lit("UNCATEGORIZED"))
    impact = F.create_map(*[F.lit(x) for kv in CATEGORY_IMPACT.items() for x in kv])[category]
    return F.struct(
        category.alias("category"), impact.alias("impact"), impact.isin("High", "Medium").alias("action_required")
    )


def config_matches(body: Column) -> Column:
    """All configuration sentences of a body, in pattern then text order, as
    struct(pattern, pos, param_name, change_type, old_default, new_default)."""
    b = F.coalesce(body, F.lit(""))

    def all_of(pattern, group):
        return F.regexp_extract_all(b, F.lit("(?iU)" + pattern), group)

    none = F.lit(None).cast("string")
    changed_param, changed_old, changed_new = (all_of(CONFIG_CHANGED_DEFAULT, g) for g in (1, 2, 3))
    new_param, new_default = (all_of(CONFIG_NEW_PARAM, g) for g in (1, 2))
    deprecated_param = all_of(CONFIG_DEPRECATED, 1)

    def entry(rank, kind, param, i, old, new):
        return F.struct(
            F.lit(rank).alias("pattern"), i.alias("pos"), param.alias("param_name"),
            F.lit(kind).alias("change_type"), old.alias("old_default"), new.alias("new_default"),
        )

    return F.concat(
        F.transform(changed_param, lambda p, i: entry(1, "changed_default", p, i, F.get(changed_old, i), F.get(changed_new, i))),
        F.transform(new_param, lambda p, i: entry(2, "new_param", p, i, none, F.get(new_default, i))),
        F.transform(deprecated_param, lambda p, i: entry(3, "deprecated", p, i, none, none)),
    )


def config_impact(change_type: Column, param: Column) -> Column:
    p = F.lower(param)
    return (
        F.when((change_type == "changed_default") & (p.contains("security") | p.contains("auth")), F.lit("High"))
        .when(change_type == "changed_default", F.lit("Medium"))
        .when((change_type == "new_param") & p.contains("security"), F.lit("High"))
        .otherwise(F.lit("Low"))
    )
