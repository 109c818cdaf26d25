"""Risk history: the state of every tool at the end of each month, without a build per month.

A tool's latest version only ever rises, so a CVE is open from the month it was published in
until the month of the first release that isn't lower than its fix. Each CVE thus adds one at
one month and takes one away at another; running sums over the months give the open ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.version import version_key
from riskloom.plans.gold import cve_risk
from riskloom.plans.patching import first_fixes


def risk_history(cve_rows: DataFrame, release_rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(tool_name, month, latest_version, n_critical, n_high, cve_risk) for the months from
    ``first`` to ``last``, beginning with a tool's first dated release. Severities and fixes are today's."""

    def month(date):
        return F.when(F.col(date).isNotNull(), F.greatest(F.trunc(date, "month"), F.lit(first)))  # what lies before the first month counts in it

    released = release_rows.filter(F.col("release_date") < F.add_months(F.lit(last), 1)).groupBy("tool_name", month("release_date").alias("month")).agg(
        F.max(F.struct(version_key("version").alias("key"), "version")).alias("newest")
    )
    opened = first_fixes(cve_rows, release_rows).filter(F.col("severity").isin("Critical", "High")).select(
        "tool_name", "severity", month("published_at").alias("opened"), month("fixed_on").alias("closed")
    )
    steps = opened.filter(F.col("closed").isNull() | (F.col("opened") < F.col("closed"))).select("tool_name", "severity", F.explode(F.array(
        F.struct(F.col("opened").alias("month"), F.lit(1).alias("step")), F.struct(F.col("closed").alias("month"), F.lit(-1).alias("step")),
    )).alias("s")).groupBy("tool_name", "s.month").agg(*[
        F.sum(F.when(F.col("severity") == severity, F.col("s.step")).otherwise(0)).alias(name) for severity, name in (("Critical", "n_critical"), ("High", "n_high"))
    ])
    months = released.groupBy("tool_name").agg(F.min("month").alias("begin")).select(
        "tool_name", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"), "begin"
    )
    upto = Window.partitionBy("tool_name").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = (
        months.join(released, ["tool_name", "month"], "left").join(steps, ["tool_name", "month"], "left")
        .select("tool_name", "month", "begin", F.max("newest").over(upto)["version"].alias("latest_version"),
                *[F.coalesce(F.sum(n).over(upto), F.lit(0)).cast("bigint").alias(n) for n in ("n_critical", "n_high")])
    )
    return state.filter(F.col("month") >= F.col("begin")).drop("begin").withColumn("cve_risk", cve_risk(F.col("n_critical"), F.col("n_high")))
