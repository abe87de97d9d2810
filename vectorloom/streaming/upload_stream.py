"""Ingest image uploads as they arrive.

Uploads arrive as Parquet files. A streaming ``dropDuplicates`` on upload_id
ignores resubmitted forms, and every micro-batch goes through the batch ingest,
which skips uploads already recorded in the store and never writes a stored
path twice, so a replayed batch adds nothing. Earlier batches count as earlier
uploads; inside a batch the order is (received_at, upload_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vectorloom.operators.uploads import place_uploads
from vectorloom.sources.image_store import ingest
from vectorloom.sources.tables import SCHEMAS


def start_upload_ingest(spark: SparkSession, folder: str, listing: DataFrame, store: str,
                        checkpoint: str, *, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting the uploads arriving in ``folder`` into the image store ``store``."""
    reader = spark.readStream.schema(SCHEMAS["upload_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(folder).dropDuplicates(["upload_id"])

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, listing, store, place_uploads)

    writer = stream.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
