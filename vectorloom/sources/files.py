"""File-system sources: inventories of folders and files as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions.text import base_name


def list_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """(path, name, length, modified_at) of every file under ``root``; contents are not read.

    Like every Spark file source, names starting with '_' or '.' and empty files
    are skipped.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(root).select("path", "length", "modificationTime")
    return files.select("path", base_name("path").alias("name"), "length",
                        F.col("modificationTime").alias("modified_at"))


def uploads_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Files dropped in a folder as upload rows (upload_id, file_name, content, received_at).

    The upload id is a hash of the path, so the same file keeps its id across runs.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(F.xxhash64("path").alias("upload_id"), base_name("path").alias("file_name"),
                        "content", F.col("modificationTime").alias("received_at"))
