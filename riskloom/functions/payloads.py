"""Schemas of landed JSON payloads and helpers to read them with native expressions.

Payloads are parsed once with ``from_json`` against a declared schema; fields that are
absent or of another type read as null. Whether a payload is a JSON object at all is
decided separately with ``json_object_keys``, which is null for invalid JSON and for
valid JSON that is not an object (arrays, ``null``, strings, HTML pages).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

RELEASE_ITEM = T.StructType([
    T.StructField("tag_name", S), T.StructField("body", S),
    T.StructField("published_at", S), T.StructField("html_url", S),
])

ISSUE = T.StructType([
    T.StructField("id", S), T.StructField("summary", S), T.StructField("type", S),
    T.StructField("status", S), T.StructField("fixVersions", T.ArrayType(S)), T.StructField("url", S),
])

# github / official_docs: {tag_name, body, published_at, html_url, releases[]};
# jira: {tool_name, version, issues[], source_url}.
RELEASE_PAYLOAD = T.StructType(
    RELEASE_ITEM.fields
    + [
        T.StructField("releases", T.ArrayType(RELEASE_ITEM)),
        T.StructField("tool_name", S), T.StructField("version", S),
        T.StructField("issues", T.ArrayType(ISSUE)), T.StructField("source_url", S),
    ]
)

# A CVSS metric is an object keyed by the scoring scheme.
_SCORE = T.StructType([T.StructField("baseScore", T.DoubleType()), T.StructField("baseSeverity", S)])
METRIC = T.StructType([
    T.StructField("cvssV3_1", _SCORE), T.StructField("cvssV3_0", _SCORE),
    T.StructField("cvssV2", _SCORE), T.StructField("cvssV4_0", _SCORE),
])

AFFECTED_VERSION = T.StructType([
    T.StructField("version", S), T.StructField("status", S), T.StructField("lessThan", S),
    T.StructField("lessThanOrEqual", S), T.StructField("versionType", S),
])

CVE_DOCUMENT = T.StructType([
    T.StructField("cveMetadata", T.StructType([
        T.StructField("cveId", S), T.StructField("datePublished", S), T.StructField("dateUpdated", S),
    ])),
    T.StructField("containers", T.StructType([
        T.StructField("cna", T.StructType([
            T.StructField("metrics", T.ArrayType(METRIC)),
            T.StructField("descriptions", T.ArrayType(T.StructType([
                T.StructField("lang", S), T.StructField("value", S),
            ]))),
            T.StructField("affected", T.ArrayType(T.StructType([
                T.StructField("vendor", S), T.StructField("product", S),
                T.StructField("versions", T.ArrayType(AFFECTED_VERSION)),
            ]))),
            T.StructField("problemTypes", T.ArrayType(T.StructType([
                T.StructField("descriptions", T.ArrayType(T.StructType([T.StructField("cweId", S)]))),
            ]))),
            T.StructField("references", T.ArrayType(T.StructType([T.StructField("url", S)]))),
        ])),
        T.StructField("adp", T.ArrayType(T.StructType([T.StructField("metrics", T.ArrayType(METRIC))]))),
    ])),
])

_NVD_METRIC = T.ArrayType(T.StructType([
    T.StructField("cvssData", _SCORE), T.StructField("baseSeverity", S),
]))
SCORE_RESPONSE = T.StructType([
    T.StructField("vulnerabilities", T.ArrayType(T.StructType([
        T.StructField("cve", T.StructType([
            T.StructField("id", S),
            T.StructField("metrics", T.StructType([
                T.StructField("cvssMetricV31", _NVD_METRIC),
                T.StructField("cvssMetricV30", _NVD_METRIC),
                T.StructField("cvssMetricV2", _NVD_METRIC),
            ])),
        ])),
    ]))),
])

COMPAT_ENTRY = T.StructType([
    T.StructField("version", S), T.StructField("java_min", S), T.StructField("scala", S),
    T.StructField("dependencies", T.MapType(S, S)),
])


def is_json_object(raw) -> Column:
    """True when the text is valid JSON whose top level is an object."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.json_object_keys(raw).isNotNull()


def parse(raw, schema: T.DataType) -> Column:
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.from_json(raw, schema)


def null_if_blank(c: Column) -> Column:
    return F.when(c != "", c)


def parse_iso_timestamp(c: Column) -> Column:
    """ISO 8601 text (``Z`` or a numeric offset) to a UTC timestamp; junk gives null."""
    return F.when(c != "", c).try_cast("timestamp")


def initcap_first(c: Column) -> Column:
    """First letter upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
