"""Text exports of query results: Markdown tables and CSV for spreadsheets.

Both render every row with column expressions and number the lines with a distributed
global position, so an export of any size is produced by many tasks; writing the lines
in ``line_no`` order gives the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import global_position


def _md_cell(c: Column) -> Column:
    text = F.coalesce(c.cast("string"), F.lit(""))
    return F.regexp_replace(F.regexp_replace(text, r"\|", r"\\|"), r"[\r\n]+", " ")


def markdown_lines(df: DataFrame, order: list[Column]) -> DataFrame:
    """(line_no, line) of a Markdown table of ``df`` with pipes escaped."""
    cols = df.columns
    head = "| " + " | ".join(c.replace("|", "\\|") for c in cols) + " |"
    rule = "|" + "|".join(" --- " for _ in cols) + "|"
    body = global_position(df, order, name="_p").select(
        (F.col("_p") + 2).cast("int").alias("line_no"),
        F.concat(F.lit("| "), F.concat_ws(" | ", *[_md_cell(F.col(c)) for c in cols]), F.lit(" |")).alias("line"),
    )
    top = df.sparkSession.createDataFrame([(1, head), (2, rule)], "line_no int, line string")
    return top.unionByName(body)


def csv_lines(df: DataFrame, order: list[Column], bom: bool = True) -> DataFrame:
    """(line_no, line) of a CSV rendering: every field quoted, quotes doubled, nulls
    as an empty pair of quotes, the header first (prefixed with a UTF-8 byte-order mark when ``bom``)."""
    cols = df.columns

    def quote(c: Column) -> Column:
        text = F.coalesce(c.cast("string"), F.lit(""))
        return F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))

    header = ",".join('"' + c.replace('"', '""') + '"' for c in cols)
    body = global_position(df, order, name="_p").select(
        (F.col("_p") + 1).cast("int").alias("line_no"), F.concat_ws(",", *[quote(F.col(c)) for c in cols]).alias("line")
    )
    top = df.sparkSession.createDataFrame([(1, ("\ufeff" if bom else "") + header)], "line_no int, line string")
    return top.unionByName(body)
