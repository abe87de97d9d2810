"""Answer search requests as they are logged.

Requests arrive as Parquet files. A streaming ``dropDuplicates`` on query_id keeps
the ids seen so far in the checkpointed state store, so a retried request is
answered once however late it comes (no watermark: late requests are answered
like any other). Each micro-batch answers its new requests from the stored
index and publishes the results under its batch id; a replayed batch publishes
again and readers take the latest version per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectorloom.operators.embed import embed_sentences
from vectorloom.plans.index_jobs import open_searcher, search_with
from vectorloom.plans.inputs import Lexicon
from vectorloom.sources import versioned
from vectorloom.sources.tables import SCHEMAS


def request_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New distinct requests with a sentence, from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS["search_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return (reader.parquet(folder).where(F.col("sentence").isNotNull())
            .dropDuplicates(["query_id"]).select("query_id", "sentence"))


def start_request_search(spark: SparkSession, folder: str, index_location: str, output: str,
                         checkpoint: str, lex: Lexicon, *, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start answering the requests in ``folder`` from the index at ``index_location``.

    The index, its walks and the lexicon are prepared once; each batch only
    embeds its requests and reads those buckets on their walks that no recent batch has read.
    """
    searcher = open_searcher(spark, index_location, keep_buckets=True)
    lex = lex.materialized()
    words = lex.words()

    def answer(batch: DataFrame, batch_id: int) -> None:
        vectors = embed_sentences(batch, ["query_id"], "sentence", lex.vocab, lex.stopwords, words=words, **lex.kwargs())
        versioned.publish_keyed(search_with(searcher, vectors), output, f"batch-{batch_id:012d}")

    writer = (request_stream(spark, folder, max_files_per_trigger).writeStream
              .foreachBatch(answer).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """The latest answers of every batch."""
    paths = sorted(versioned.current_by_key(spark, output).values())
    if not paths:
        return spark.createDataFrame([], "query_id bigint, rank int, id string, sentence string, distance double")
    return spark.read.parquet(*paths)
