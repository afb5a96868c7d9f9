"""Streaming ingest with ``foreachBatch``.

A landing folder receives Parquet files of line records
(``src_file, line_no, landed_at, body``); a file source picks up new files
and each micro-batch is applied to the stored tables like any newly landed files
(``kvitto.plans.refresh``). A landed file always arrives whole in one
micro-batch, so the all-or-nothing file rule is checked inside the batch.

Each micro-batch publishes one version of the tables, so it costs what its files
change, however long the stream has run. A batch replayed after a failure finds its
files applied and changes nothing; progress lives in the query checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kvitto.functions.dates import epoch_ms_to_date
from kvitto.operators.documents import conform_lines
from kvitto.plans import bronze as bronze_plans
from kvitto.plans import refresh
from kvitto.sources.store import Store, working_tables


def landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """New line-record files appearing under ``path``, oldest first."""
    reader = spark.readStream.schema(StructType.fromDDL(refresh.LANDED_DDL))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(stream: DataFrame, handle, checkpoint: str):
    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_ingest(spark: SparkSession, landing: dict[str, str], root: str, checkpoint: str, files_per_batch: int | None = None,
                 derive: bool = True):
    """Start an available-now stream that applies new files to the tables under ``root``.
    ``landing`` names the folder of each collection, such as receipts and users. Without
    ``derive``, only their bronze tables are kept, unless the store has items already."""
    streams = [landing_stream(spark, folder, files_per_batch).withColumn("_collection", F.lit(c)) for c, folder in landing.items()]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if len(landing) > 1:  # read by each collection
            batch.persist()
        try:
            refresh.apply_files(Store(batch.sparkSession, root), {
                c: batch.where(F.col("_collection") == c).drop("_collection") for c in landing}, derive)
        finally:
            batch.unpersist()

    return _start(reduce(DataFrame.unionByName, streams), handle, checkpoint)


def rejected_files(spark: SparkSession, root: str, collection: str) -> DataFrame:
    """Files of a collection that the stream rejected, with the reason."""
    return Store(spark, root).table(refresh.FILES).where((F.col("collection") == collection) & (F.col("status") == "rejected"))


# --- daily scan counts -----------------------------------------------------

SCANS = "silver.scan_days"


def start_daily_scan_counts(spark: SparkSession, landing: str, root: str, checkpoint: str,
                            files_per_batch: int | None = None):
    """Stream that records (scan day, receipt id) pairs of accepted lines."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, root)
        record = store.record()
        if record.get("batch", -1) < batch_id:  # a replayed batch is in the table already
            with working_tables(batch.sparkSession) as keep:
                # Stored first: filters on parsed columns would parse each line again for every column they name.
                lines = keep(conform_lines(batch, "receipts").select("src_file", "blank", "problem", "id", "dateScanned"), "lines")
                pairs = (bronze_plans.accepted_lines(lines).where(F.col("dateScanned").isNotNull())
                         .select(epoch_ms_to_date("dateScanned").alias("scan_day"), "id").distinct())
                store.append(record, SCANS, pairs)
            store.publish({**record, "batch": batch_id})

    return _start(landing_stream(spark, landing, files_per_batch), handle, checkpoint)


def daily_scan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct receipts per scan day over every batch so far; a receipt seen twice on one day counts once."""
    return Store(spark, root).table(SCANS).groupBy("scan_day").agg(F.count_distinct("id").cast("bigint").alias("receipts"))
