"""UTF-8 text datasets, one row per line, split on LF only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectorloom.sources import versioned


def write_text(df: DataFrame, path: str) -> None:
    """Write the single string column of ``df`` as LF-terminated UTF-8 lines."""
    df.write.option("lineSep", "\n").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """(value) lines of a text dataset; a lone CR stays inside its line."""
    return spark.read.option("lineSep", "\n").text(path)


def publish_text(df: DataFrame, location: str) -> str:
    """Replace the text dataset at ``location`` with the lines of ``df``."""
    version, path = versioned.new_version(location)
    write_text(df, path)
    versioned.commit(df.sparkSession, location, version, path)
    return path


def read_current_text(spark: SparkSession, location: str) -> DataFrame:
    """The lines of the current version at ``location``."""
    return read_text(spark, versioned.current(spark, location))
