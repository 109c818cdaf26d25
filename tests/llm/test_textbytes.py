"""Memory of the steps that work on texts must not grow with the number or length of the rows."""

import pyarrow as pa
from pyspark.sql import functions as F

from riskloom.llm.textbytes import BATCH_BYTES, map_texts


def test_batches_are_bounded_in_bytes(spark):
    def each(part):
        return pa.RecordBatch.from_arrays([pa.array([part.num_rows]), pa.array([part.column(0).buffers()[2].size])], names=["n", "held"])

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = map_texts(texts, "text", "n long, held long", each).collect()
    assert sum(r.n for r in found) == 2000
    assert max(r.held for r in found) <= BATCH_BYTES + 20_000
