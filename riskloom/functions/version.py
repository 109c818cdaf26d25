"""Version algebra as native Column expressions.

A version string is turned into an orderable struct key whose natural Spark ordering is
SemVer 2.0 precedence, so ``orderBy``, ``max_by``, window ordering and ``<``/``<=``
comparisons all work without a Python UDF:

    struct(major bigint, major_digits string, minor bigint, minor_digits string,
           patch bigint, patch_digits string, is_release boolean,
           pre array<struct(is_alpha boolean, num bigint, str string)>)

* ``is_release`` is false for pre-releases, so ``1.0.0-rc.1 < 1.0.0``.
* Pre-release identifiers compare left to right; digits-only identifiers compare
  numerically and sort below alphanumeric ones (``is_alpha`` false < true); alphanumeric
  ones compare by code point; a shorter identifier list that is a prefix sorts first
  (native array ordering).
* A number that fits a bigint is held as such, beside an empty string. A longer one counts as the
  largest bigint, beside its length and digits, so numbers of any length compare right.
* Unparseable strings get the key of ``0.0.0``.

Versions whose keys are equal (``3.6`` and ``3.6.0``) are ordered by the string itself
wherever a total order is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space, including Unicode space separators.
_WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"

# Grammar of a comparable version: one optional v/V, major[.minor[.patch]],
# optional -pre-release, optional +build (ignored).
SEMVER_PATTERN = (
    r"^[vV]?(\d+)(?:\.(\d+))?(?:\.(\d+))?(?:-([0-9A-Za-z.\-]+))?(?:\+[0-9A-Za-z.\-]+)?$"
)

# A tag is a valid release version when, after trimming and dropping leading v/V
# characters, it matches this pattern (case is kept; "3.6" stays "3.6").
RELEASE_VERSION_PATTERN = r"^\d+\.\d+(\.\d+)?(-[a-zA-Z0-9.]+)?$"

# Rejection reasons of version normalisation.
REASON_EMPTY = "Empty version string"
REASON_ONLY_PREFIX = "Version is only prefix"
REASON_INVALID = "Invalid semver format"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def normalize_tag(tag) -> Column:
    """struct(version, reason) for a raw release tag.

    The tag is trimmed, all leading v/V characters are removed and it is trimmed again;
    it is valid when the result matches ``RELEASE_VERSION_PATTERN``.
    """
    tag = _col(tag)
    cleaned = strip_ws(F.regexp_replace(strip_ws(tag), r"^[vV]+", ""))
    valid = cleaned.rlike(RELEASE_VERSION_PATTERN)
    reason = (
        F.when(tag.isNull() | (tag == ""), F.lit(REASON_EMPTY))
        .when(cleaned == "", F.lit(REASON_ONLY_PREFIX))
        .when(~valid, F.lit(REASON_INVALID))
    )
    version = F.when(tag.isNotNull() & (tag != "") & valid, cleaned)
    return F.struct(version.alias("version"), reason.alias("reason"))


def _number(digits: Column) -> tuple[Column, Column]:
    """Digits as (bigint, string) that sort like the number they write."""
    value = digits.try_cast("bigint")
    figures = F.regexp_replace(digits, "^0+(?=.)", "")
    long_ = F.concat(F.lpad(F.length(figures).cast("string"), 9, "0"), figures)
    return F.coalesce(value, F.lit(LARGEST)), F.when(value.isNull(), long_).otherwise("")


def _parts(c):
    s = strip_ws(_col(c))
    s = F.coalesce(s, F.lit(""))
    ok = s.rlike(SEMVER_PATTERN)
    roomy = F.length(_col(c)) > 18  # only then can a number be too long, which is rare

    def num(i):
        g = F.regexp_extract(s, SEMVER_PATTERN, i)
        value, digits = _number(g)
        return F.when(ok & (g != ""), value).otherwise(F.lit(0).cast("bigint")), F.when(roomy & ok & (g != ""), digits).otherwise("")

    pre = F.when(ok, F.regexp_extract(s, SEMVER_PATTERN, 4)).otherwise(F.lit(""))
    return num(1), num(2), num(3), pre


def _pre_identifiers(pre: Column) -> Column:
    def identifier(x):
        digits = x.rlike(r"^[0-9]+$")
        number, figures = _number(x)
        return F.struct(
            (~digits).alias("is_alpha"),
            F.when(digits, number).otherwise(F.lit(0).cast("bigint")).alias("num"),
            F.when(digits, figures).otherwise(x).alias("str"),
        )

    ids = F.transform(F.split(pre, r"\."), identifier)
    return F.when(pre == "", F.slice(ids, 1, 0)).otherwise(ids)


LARGEST = 2**63 - 1
CORE_FIELDS = ["major", "major_digits", "minor", "minor_digits", "patch", "patch_digits"]


def version_key(c) -> Column:
    """Orderable SemVer key of a version string (see module docstring)."""
    major, minor, patch, pre = _parts(c)
    return F.struct(
        *[part.alias(name) for part, name in zip([*major, *minor, *patch], CORE_FIELDS, strict=True)],
        (pre == "").alias("is_release"),
        _pre_identifiers(pre).alias("pre"),
    )


def core_key(c) -> Column:
    """Orderable (major, minor, patch) key; a pre-release equals its core."""
    major, minor, patch, _ = _parts(c)
    return F.struct(*[part.alias(name) for part, name in zip([*major, *minor, *patch], CORE_FIELDS, strict=True)])


def core_of(key: Column) -> Column:
    """The (major, minor, patch) part of a ``version_key`` struct."""
    return F.struct(*[key[name].alias(name) for name in CORE_FIELDS])


def is_comparable(c) -> Column:
    """True when the string follows the comparable version grammar."""
    return F.coalesce(strip_ws(_col(c)).rlike(SEMVER_PATTERN), F.lit(False))


def upgrade_risk(latest_key: Column, previous_key: Column) -> Column:
    """High / Medium / Low for a major / minor / patch step between two keys, else Unknown."""

    def higher(part):
        return F.struct(latest_key[part], latest_key[f"{part}_digits"]) > F.struct(previous_key[part], previous_key[f"{part}_digits"])

    return (
        F.when(previous_key.isNull(), F.lit("Unknown"))
        .when(higher("major"), F.lit("High"))
        .when(higher("minor"), F.lit("Medium"))
        .when(higher("patch"), F.lit("Low"))
        .otherwise(F.lit("Unknown"))
    )


_COND_PATTERN = r"^(>=|<=|>|<|=)?\s*(.*)$"
_WILDCARD_PATTERN = r"^((?:\d+\.)*)[xX*](?:\.[xX*])*$"


def _condition_holds(cond: Column, vkey: Column) -> Column:
    """True/False for one trimmed spec condition, null when it is not understood."""
    op = F.regexp_extract(cond, _COND_PATTERN, 1)
    target = F.trim(F.regexp_extract(cond, _COND_PATTERN, 2))
    is_wild = target.rlike(_WILDCARD_PATTERN)
    prefix = F.regexp_replace(F.regexp_extract(target, _WILDCARD_PATTERN, 1), r"\.$", "")
    prefix_parts = F.when(prefix == "", F.array().cast("array<string>")).otherwise(F.split(prefix, r"\."))
    version_parts = F.array(*[F.struct(vkey[p].alias("n"), vkey[f"{p}_digits"].alias("digits")) for p in ("major", "minor", "patch")])
    wild_ok = (F.size(prefix_parts) <= 3) & F.forall(
        F.transform(prefix_parts, lambda p, i: F.struct(*[c.alias(n) for c, n in zip(_number(p), ("n", "digits"), strict=True)]) == F.get(version_parts, i)),
        lambda b: F.coalesce(b, F.lit(False)),
    )
    tkey = version_key(target)
    cmp_ok = (
        F.when(op == ">=", vkey >= tkey)
        .when(op == "<=", vkey <= tkey)
        .when(op == ">", vkey > tkey)
        .when(op == "<", vkey < tkey)
        .otherwise(vkey == tkey)
    )
    return F.when(is_wild, wild_ok).when(target.rlike(SEMVER_PATTERN), cmp_ok)


def satisfies(version, spec) -> Column:
    """Whether ``version`` satisfies a comma-separated spec such as ``>= 3.0.0, < 3.6.0``.

    Conditions are ANDed; an operator may be omitted (meaning ``=``); a wildcard
    component (``3.4.x``, ``3.*``) requires equal leading components and ignores the
    pre-release; ``*`` or an empty spec matches everything. Any condition that is not
    understood makes the result null.
    """
    vkey = version_key(version)
    spec = _col(spec)
    conds = F.transform(F.split(spec, ","), lambda c: F.trim(c))
    checks = F.transform(conds, lambda c: _condition_holds(c, vkey))
    any_unknown = F.exists(checks, lambda b: b.isNull())
    blank = spec.isNull() | (F.trim(spec) == "") | (F.trim(spec) == "*")
    return F.when(blank, F.lit(True)).when(any_unknown, F.lit(None).cast("boolean")).otherwise(
        F.forall(checks, lambda b: b)
    )
