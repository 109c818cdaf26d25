"""Set-based substring search.

Two strategies answer the same question. When the number of (text, term) pairs is
small enough — both counts are measured first — the distinct terms are broadcast and
every text is tested against every term with ``instr``. Beyond that bound the anchored n-gram equi-join below is used, whose cost grows with the
text length rather than with the number of terms.


``substring_matches`` answers "which texts contain which terms" for a table of terms
and a table of texts without comparing every term with every text: each term is
anchored on its first ``min(len, anchor)`` characters, texts are exploded into their
substrings of the anchor lengths in use (at most ``anchor`` distinct lengths), the two
meet in an equi-join on the substring and every candidate is verified with the
characters that follow it in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.version import strip_ws


# Largest number of (text, term) pairs tested by broadcasting the terms.
MAX_BROADCAST_PAIRS = 50_000_000
# Largest number of distinct terms ever broadcast.
MAX_BROADCAST_TERMS = 100_000
# Largest number of distinct terms whose anchors are broadcast to prune n-grams map-side.
MAX_ANCHOR_TERMS = 1_000_000
# Characters of a text in which the places of terms are looked up together.
PIECE = 64


def substring_matches(terms: DataFrame, texts: DataFrame, text_keys: list[str], anchor: int = 4,
                      max_pairs: int = MAX_BROADCAST_PAIRS, text_count: int | None = None) -> DataFrame:
    """(term, *text_keys) for every text containing the term (case-sensitive).

    ``terms``: term (non-empty). ``texts``: ``text_keys`` + text. ``text_count`` is an
    upper bound on the number of texts when the caller knows one cheaply (for example
    the row count of the table the texts come from); otherwise the texts are counted.
    """
    t = terms.select("term").filter(F.col("term").isNotNull() & (F.col("term") != "")).distinct()
    body = texts.select(*text_keys, F.col("text")).filter(F.col("text").isNotNull() & (F.col("text") != ""))
    n_terms = t.count()
    if n_terms == 0:
        return body.select(F.lit(None).cast("string").alias("term"), *text_keys).limit(0)
    if n_terms <= MAX_BROADCAST_TERMS and n_terms * (text_count if text_count is not None else body.count()) <= max_pairs:
        pairs = body.join(F.broadcast(t), F.instr(F.col("text"), F.col("term")) > 0)
        return pairs.select("term", *text_keys)
    longest, lengths = t.agg(F.max(F.length("term")), F.sort_array(F.collect_set(F.least(F.length("term"), F.lit(anchor))))).first()
    t = t.withColumn("gram", F.substring("term", 1, anchor))
    # Finding a place in a string takes time with its length, so texts are cut first; pieces overlap
    # by a term's length. Plain columns are compiled, while functions on arrays would be interpreted.
    pieces = body.withColumn("start", F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(PIECE))))
    pieces = pieces.select(*text_keys, F.substring(F.col("text"), F.col("start"), F.lit(PIECE + longest - 1)).alias("piece"))
    places = pieces.withColumn("place", F.explode(F.sequence(F.lit(1), F.least(F.length("piece"), F.lit(PIECE)))))
    places = places.withColumn("gram", F.explode(F.array(*[F.substring(F.col("piece"), F.col("place"), F.lit(n)) for n in lengths])))
    rest = F.substring(F.col("piece"), F.col("place"), F.lit(longest))
    if n_terms <= MAX_ANCHOR_TERMS:
        # With a bounded term set the anchors are broadcast, so only places that start a term leave the map side.
        found = places.join(F.broadcast(t), (places.gram == t.gram) & F.startswith(rest, F.col("term")))
    else:
        found = places.select(*text_keys, "gram", rest.alias("rest")).join(t, "gram").filter(F.startswith("rest", "term"))
    return found.select("term", *text_keys).distinct()


def sanitize_term(c: Column) -> Column:
    """Search text with ``%`` and ``;`` removed, ``_`` turned into a space, trimmed."""
    return strip_ws(F.regexp_replace(F.regexp_replace(c, "[%;]", ""), "_", " "))
