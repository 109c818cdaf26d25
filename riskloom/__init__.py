"""riskloom: software-version risk analytics on Spark.

Landed release notes, vulnerability documents, feeds, compatibility documents and an
asset inventory are cleaned into typed tables and answered with set-based queries.
Every transformation is a DataFrame plan built from native Column expressions, so the
work stays inside Catalyst and whole-stage code generation.
"""

from riskloom.lake import Lake, DEFAULT_AS_OF

__all__ = ["Lake", "DEFAULT_AS_OF"]
