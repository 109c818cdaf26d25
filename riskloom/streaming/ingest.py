"""Structured Streaming jobs over landing folders.

Both jobs read a landing folder as a file stream. Each micro-batch is reduced to its
own winners (an associative ``max``/``min`` over orderable structs) and appended to a
``BatchLog`` under its batch id, which costs O(batch) however large the table has
grown; readers fold the committed batches with the same aggregate. The final table
therefore does not depend on how files were split into micro-batches or in which order
they arrived, and a micro-batch replayed after a failure (between its append and the
checkpoint commit) is skipped by its batch marker. Progress is checkpointed: a
restarted query skips files already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions import payloads as P
from riskloom.operators.tables import BatchLog
from riskloom.plans import cves as V
from riskloom.plans import releases as R
from riskloom.sources.tables import INPUT_SCHEMAS



def _read_stream(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    """A file stream over a landing folder; a path ending in ``.parquet`` that is a
    single file is read as that file of its folder."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, _, fname = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", fname).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def start_release_stream(spark: SparkSession, landing_path: str, table_root: str, rejects_root: str,
                         checkpoint: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Fold landed release files into a table of per-key winners (see
    ``releases.release_winners``) and append each micro-batch's rejects."""
    winners = BatchLog(spark, table_root)
    rejects = BatchLog(spark, rejects_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        build = R.ReleaseBuild(batch)
        winners.append(R.release_winners(build.normalized), batch_id)
        rejects.append(build.rejects.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    writer = _read_stream(spark, landing_path, "release_landing", max_files).writeStream.foreachBatch(fold).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def release_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Current silver release rows from the streamed winners log."""
    return R.rows_from_winners(R.merge_winners(BatchLog(spark, table_root).read()))


def rejects_table(spark: SparkSession, rejects_root: str) -> DataFrame:
    return BatchLog(spark, rejects_root).read()


def qualifying_pairs(landing: DataFrame, catalog: DataFrame) -> DataFrame:
    """(cve_id, tool_name, crawled_at, severity, cvss_score) for every landing row whose
    document, evaluated alone, gives a Critical or High CVE for a matched product."""
    docs = landing.filter(P.is_json_object("raw_json")).select(
        F.sha2(F.concat_ws("\u0001", F.col("raw_json"), F.col("crawled_at").cast("string")), 256).alias("cve_id"),
        "crawled_at",
        P.parse("raw_json", P.CVE_DOCUMENT).alias("doc"),
    ).withColumn("real_id", F.col("doc.cveMetadata.cveId")).filter(F.col("real_id").isNotNull() & (F.col("real_id") != ""))
    flat = V.flatten_documents(docs).filter(F.col("severity").isin("Critical", "High"))
    matches = V.product_matches(docs, catalog).select("cve_id", "tool_name").distinct()
    ids = docs.select("cve_id", "real_id")
    j = flat.join(matches, "cve_id").join(ids, "cve_id")
    return j.select(F.col("real_id").alias("cve_id"), "tool_name", "crawled_at", "severity", "cvss_score")


def first_alerts(pairs: DataFrame) -> DataFrame:
    """One row per pair from its earliest qualifying crawl (ties: greatest score)."""
    first = pairs.groupBy("cve_id", "tool_name").agg(
        F.min(F.struct("crawled_at", F.coalesce(-F.col("cvss_score"), F.lit(float("inf"))).alias("neg_score"), "severity", "cvss_score")).alias("f")
    )
    return first.select(
        "cve_id", "tool_name", F.col("f.crawled_at").alias("first_crawled_at"),
        F.col("f.severity").alias("severity"), F.col("f.cvss_score").alias("cvss_score"),
    )


def start_alert_stream(spark: SparkSession, landing_path: str, catalog: DataFrame, table_root: str,
                       checkpoint: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Critical/high CVE-tool pairs, each kept once with its earliest qualifying crawl."""
    table = BatchLog(spark, table_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        table.append(first_alerts(qualifying_pairs(batch, catalog)), batch_id)

    writer = _read_stream(spark, landing_path, "cve_landing", max_files).writeStream.foreachBatch(fold).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def alert_table(spark: SparkSession, table_root: str) -> DataFrame:
    """One row per qualifying pair from the streamed alert log."""
    batches = BatchLog(spark, table_root).read().select(
        "cve_id", "tool_name", F.col("first_crawled_at").alias("crawled_at"), "severity", "cvss_score"
    )
    return first_alerts(batches)
