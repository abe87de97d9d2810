"""Image upload jobs: validation, naming and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.operators import uploads as up
from vectorloom.session import run_dir
from vectorloom.sources.image_store import ingest, read_store
from vectorloom.sources.tables import read_table


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.distinct_uploads(read_table(spark, data_dir, "upload_requests"))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every distinct upload."""
    return up.validate_uploads(_uploads(spark, data_dir)).select("upload_id", "file_name", "status")


def stored_upload_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe stored name of every accepted upload."""
    ok = up.validate_uploads(_uploads(spark, data_dir)).where(F.col("status") == "ok")
    return up.with_stored_names(ok).select("upload_id", "safe_name", "stem", "extension", "stored_name")


def ingest_uploads(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Validate, name and store every upload; a second run over the same input adds nothing."""
    store = store or run_dir(spark, "image_store")
    listing = read_table(spark, data_dir, "store_listing")
    uploads = _uploads(spark, data_dir)
    ingest(uploads, listing, store, up.place_uploads)
    return read_store(spark, store).select("upload_id", "status", "stored_path", "length")


def store_files(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store every upload under its own base name unless that path is taken."""
    store = store or run_dir(spark, "image_store_by_name")
    listing = read_table(spark, data_dir, "store_listing")
    ingest(_uploads(spark, data_dir), listing, store, up.copy_by_base_name)
    return read_store(spark, store).select("upload_id", "basename", "status", "stored_path", "length")
