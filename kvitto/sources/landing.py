"""Landed feeds: one row per line of a newline-delimited JSON file.

Columns ``src_file, line_no, landed_at, body``; a file is the natural batch.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvitto import schemas
from kvitto.operators.joins import join_lookup
from kvitto.session import new_folder
from kvitto.sources.tables import materialize


def feed_path(data_dir: str, collection: str) -> str:
    return f"{data_dir.rstrip('/')}/{schemas.FEEDS[collection]}.parquet"


def read_feed(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    """The landed lines of one collection (``receipts``, ``users``, ``brands``)."""
    return spark.read.parquet(feed_path(data_dir, collection)).select(*schemas.LANDED_COLUMNS)


def stored_files(spark: SparkSession, data_dir: str, collection: str) -> list[tuple[int, str, int]]:
    """(modification time, path, length) of the files that hold a feed's lines, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(feed_path(data_dir, collection))
    fs, folders, found = path.getFileSystem(spark._jsc.hadoopConfiguration()), [path], []
    while folders:
        # One text for a whole folder, as it may hold very many files.
        listed = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(folders.pop()))
        for name, is_folder, rest in re.findall(r"FileStatus\{path=(.*?); isDirectory=(\w+);(.*?)\}", listed):
            if is_folder == "true":
                folders.append(spark._jvm.org.apache.hadoop.fs.Path(name))
            elif not name.rsplit("/", 1)[1].startswith(("_", ".")):
                numbers = dict(re.findall(r"(\w+)=(\d+)", rest))
                found.append((int(numbers["modification_time"]), name, int(numbers["length"])))
    return sorted(found)


def read_ndjson_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines straight from newline-delimited JSON files on storage.

    ``src_file`` is the file's path, or its name where files lie in folders
    named ``src_file=<name>``; ``landed_at`` is its modification time. The files are
    read once and their lines stored. A line's number follows from its place in its block and
    the lines of earlier blocks, so no text is shuffled and no file is numbered by one task.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    name = F.col("src_file") if "src_file" in text.columns else F.col("_metadata.file_path")
    lines = materialize(text.select(
        F.col("value").alias("body"), name.cast("string").alias("src_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("_pos")), new_folder(spark, "lines"))
    earlier = Window.partitionBy("src_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("src_file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first")).select(
        "src_file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return (join_lookup(lines, blocks, ["src_file", "block"])
            .select("src_file", (F.col("_pos") + F.col("shift")).alias("line_no"), "landed_at", "body"))
