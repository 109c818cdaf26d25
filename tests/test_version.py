"""Version algebra: every way to write a version and properties against the plain-Python order."""

import operator
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model as M
from riskloom.functions.version import core_key, normalize_tag, satisfies, upgrade_risk, version_key

#: One text for every way to write a version, with what it must be read as.
WRITTEN = {
    f"{v}{'.'.join(map(str, core))}{pre}{build}": (*core, 0, 0)[:3] + (not pre,)
    for v, core, pre, build in product(("", "v", "V"), ((7,), (7, 20), (7, 20, 11)), ("", "-b", "-0.b-c"), ("", "+5.x"))
}
UNREADABLE = ["", "vv7", "7.", "7.20.11.4", "7-", "7+", "x7", "7 20"]

#: Lowest first: numbers before words, capitals before small letters, a shorter list before a longer one.
ASCENDING = ["4.7-2", "4.7-10", "4.7-10.0", "4.7-Q", "4.7-q", "4.7-q.3", "4.7-q.20", "4.7-q.20.a", "4.7-q.z", "4.7", "4.7.1-a", "4.7.1", "4.10", "11"]
OPERATORS = {">=": operator.ge, "<=": operator.le, ">": operator.gt, "<": operator.lt, "=": operator.eq, "": operator.eq}


def test_reading(spark):
    df = spark.createDataFrame([(v,) for v in [*WRITTEN, *UNREADABLE]], "v string").select("v", version_key("v").alias("k"))
    got = {r.v: (r.k.major, r.k.minor, r.k.patch, r.k.is_release) for r in df.collect()}
    assert got == WRITTEN | dict.fromkeys(UNREADABLE, (0, 0, 0, True))


def test_order(spark):
    df = spark.createDataFrame([(v,) for v in sorted(ASCENDING)], "v string")
    assert [r.v for r in df.orderBy(version_key("v")).collect()] == ASCENDING


def test_specs(spark):
    place = {v: i for i, v in enumerate(ASCENDING)}
    rows = [(v, f"{sign}{gap}{bound}", test(place[v], place[bound])) for v, bound in product(ASCENDING, repeat=2) for sign, test in OPERATORS.items() for gap in ("", " ")]
    rows += [(v, " > 4.7-Q ,<4.7.1", place["4.7-Q"] < place[v] < place["4.7.1"]) for v in ASCENDING]
    rows += [(v, f"4.7.{any_}", v.startswith("4.7")) for v in ASCENDING for any_ in "x*"] + [(v, "4.x", v[0] == "4") for v in ASCENDING]
    rows += [("4.7", s, True) for s in ("*", "", None)] + [("4.7", s, None) for s in ("~4", "==4.7", "^4.7", "four")]
    df = spark.createDataFrame(rows, "v string, s string, want boolean").withColumn("got", satisfies("v", "s"))
    assert df.filter(~F.col("got").eqNullSafe(F.col("want"))).collect() == []


def test_normalize_tags(spark):
    tags = ["v1.0.0", " V1.2 ", "", "v", "vv", "release-1.0", "1.2.3.4", "1.0.0-rc.1", None, " vV2.0-beta ",
            "nightly-20240101", "  v3.0.2 ", "2.0-RC1"]
    df = spark.createDataFrame([(t,) for t in tags], "t string").select("t", normalize_tag("t").alias("n"))
    for r in df.collect():
        assert (r.n.version, r.n.reason) == M.normalize(r.t), r.t


def test_upgrade_risk(spark):
    rows = [("2.0.0", "1.9.9", "High"), ("1.3.0", "1.2.9", "Medium"), ("1.2.4", "1.2.3", "Low"),
            ("1.2.3", "1.2.3-rc.1", "Unknown"), ("1.0.0", None, "Unknown")]
    df = spark.createDataFrame(rows, "a string, b string, e string").select(
        "e", upgrade_risk(version_key("a"), F.when(F.col("b").isNotNull(), version_key("b"))).alias("g")
    )
    assert all(r.e == r.g for r in df.collect())


ident = st.one_of(st.integers(0, 30).map(str), st.sampled_from(["alpha", "beta", "rc", "RC1", "x", "a-b"]))
versions = st.builds(
    lambda core, pre, v: ("v" if v else "") + ".".join(map(str, core)) + ("-" + ".".join(pre) if pre else ""),
    st.lists(st.integers(0, 12), min_size=1, max_size=3),
    st.lists(ident, max_size=3),
    st.booleans(),
) | st.sampled_from(["junk", "", "1.2.3.4", "1..2"])


@settings(max_examples=25, deadline=None)
@given(st.lists(versions, min_size=2, max_size=25))
def test_order_matches_plain_python(spark, vs):
    df = spark.createDataFrame([(v,) for v in vs], "v string").withColumn("k", version_key("v"))
    got = [r.v for r in df.orderBy("k", "v").collect()]
    assert got == M.sort_versions(vs)


@settings(max_examples=15, deadline=None)
@given(st.lists(versions, min_size=2, max_size=15))
def test_core_key_order(spark, vs):
    df = spark.createDataFrame([(v,) for v in vs], "v string").withColumn("k", core_key("v"))
    got = [M.core(r.v) for r in df.orderBy("k").collect()]
    assert got == sorted(M.core(v) for v in vs)


def test_long_numbers(spark):
    """Numbers too long for a bigint still count as numbers, with or without leading zeros."""
    nines = "9" * 18
    vs = [f"1.{nines}", f"1.1{'0' * 18}", f"1.{'0' * 30}7", f"1.{'2' * 25}", f"1.{'3' * 24}", f"{'4' * 25}.0", f"{'4' * 24}5.0", "1.8", f"1.2-{'5' * 25}", "1.2-6", "1.2-a", f"1.2-rc.{'7' * 40}", "1.2-rc.8"]
    df = spark.createDataFrame([(v,) for v in vs], "v string")
    assert [r.v for r in df.orderBy(version_key("v"), "v").collect()] == M.sort_versions(vs)
    assert [r.v for r in df.orderBy(core_key("v"), version_key("v"), "v").collect()] == M.sort_versions(vs)
    risks = [("1." + "9" * 30, "1." + "8" * 30, "Medium"), ("2" * 30 + ".0", "1" * 30 + ".9", "High"), ("1.0." + "9" * 20, "1.0." + "9" * 20, "Unknown")]
    df = spark.createDataFrame(risks, "a string, b string, e string").select("e", upgrade_risk(version_key("a"), version_key("b")).alias("g"))
    assert all(r.e == r.g for r in df.collect())
    df = spark.createDataFrame([(f"{'4' * 25}.1", f"{'4' * 25}.x", True), (f"{'4' * 25}.1", f"{'4' * 24}5.x", False)], "v string, s string, e boolean")
    assert all(r.e == r.g for r in df.select("e", satisfies("v", "s").alias("g")).collect())
