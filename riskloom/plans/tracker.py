"""Issue-tracker projects: the newest released version of each project.

Trackers hold a list of versions for each project, fetched time and again; the latest fetch
counts. Names follow the version scheme of Python packages (PEP 440), where ``1.2`` and
``1.2.0.0`` are one version; other names are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.version import strip_ws

NAME_PATTERN = (
    r"(?i)^v?(?:(\d+)!)?(\d+(?:\.\d+)*)(?:[-_.]?(alpha|a|beta|b|preview|pre|c|rc)[-_.]?(\d*))?"
    r"(?:-(\d+)|[-_.]?(post|rev|r)[-_.]?(\d*))?(?:[-_.]?(dev)[-_.]?(\d*))?(?:\+([a-z0-9]+(?:[-_.][a-z0-9]+)*))?$"
)
PHASES = {"a": 0, "b": 1, "c": 2, "r": 2, "p": 2}  # by first letter; a release without a phase comes after them


def name_key(name: Column) -> Column:
    """Orderable key of a version name, null when it isn't one."""
    name = strip_ws(name)
    part = lambda i: F.lower(F.regexp_extract(name, NAME_PATTERN, i))
    number = lambda text: F.coalesce(text.try_cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    phase, post, dev = part(3), F.concat(part(5), part(6)) != "", part(8) != ""
    phases = F.coalesce(*[F.when(phase.startswith(letter), n) for letter, n in PHASES.items()], F.when(dev & ~post, -1), F.lit(3))
    local = F.filter(F.split(part(10), "[-_.]"), lambda s: s != "")
    key = F.struct(
        number(part(1)).alias("epoch"),
        F.transform(F.split(F.regexp_replace(part(2), r"(?:\.0+)+$", ""), r"\."), number).alias("release"),
        phases.alias("phase"), number(part(4)).alias("phase_number"),
        post.alias("post"), number(F.concat(part(5), part(7))).alias("post_number"),
        (~dev).alias("finished"), number(part(9)).alias("dev_number"),
        F.transform(local, lambda s: F.struct(s.rlike(r"^\d+$").alias("is_number"), number(s).alias("number"), F.when(s.rlike(r"^\d+$"), "").otherwise(s).alias("word"))).alias("local"),
    )
    return F.when(name.rlike(NAME_PATTERN), key)


def latest_released(fetches: DataFrame) -> DataFrame:
    """(project_key, tool_name, latest_released, released_versions) per tracker project.

    ``latest_released`` is spelled as in the tracker; of two spellings of one version the later in
    the list counts. Projects without a released version have no row.
    """
    last = fetches.groupBy("project_key").agg(F.max_by(F.struct("tool_name", "versions"), F.struct("fetched_at", "fetch_id")).alias("f"))
    listed = last.select("project_key", "f.tool_name", F.posexplode("f.versions").alias("pos", "v"))
    released = listed.filter(F.col("v.released") & ~F.coalesce("v.archived", F.lit(False)))
    keyed = released.select("project_key", "tool_name", "pos", "v.name", name_key(F.col("v.name")).alias("key")).filter(F.col("key").isNotNull())
    return keyed.groupBy("project_key", "tool_name").agg(
        F.max(F.struct("key", "pos", "name")).alias("best"), F.size(F.collect_set("key")).cast("long").alias("released_versions"),
    ).select("project_key", "tool_name", F.col("best.name").alias("latest_released"), "released_versions")
