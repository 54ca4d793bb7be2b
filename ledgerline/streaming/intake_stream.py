"""Continuous order intake over submissions as they arrive.

Each micro-batch is staged like a batch of its own, under the stream's name as writer. One that is
replayed after a restart gets its numbers again and replaces its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.intake import last_set_number, stage_orders
from ledgerline.schemas import schema_of
from ledgerline.session import scratch_folder
from ledgerline.sources.staging import StagingStore


def start_intake_stream(spark: SparkSession, submissions_path: str, store_path: str,
                        checkpoint: str, staged_header: DataFrame | None = None,
                        available_now: bool = False, interval: str = "10 seconds",
                        max_files_per_trigger: int | None = None,
                        writer: str = "intake-stream") -> StreamingQuery:
    """Start intake over the Parquet submissions arriving under ``submissions_path``.

    The store belongs to the stream: a writer of another name is refused.
    """
    reader = spark.readStream.schema(schema_of("submissions"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    store = StagingStore(spark, store_path, writer)

    def stage(batch: DataFrame, batch_id: int) -> None:
        after = last_set_number(staged_header) if staged_header is not None else 0
        stage_orders(batch, store, batch_id, after)

    stream = (reader.parquet(submissions_path).writeStream.foreachBatch(stage)
              .option("checkpointLocation", checkpoint))
    stream = stream.trigger(availableNow=True) if available_now \
        else stream.trigger(processingTime=interval)
    return stream.start()


def intake_outcomes(spark: SparkSession, store_path: str) -> DataFrame:
    """Submission outcomes of every committed micro-batch."""
    out = StagingStore(spark, store_path).outcomes()
    if out is None:
        return spark.createDataFrame(
            [], "submission_id bigint, accepted boolean, order_count int, line_count int, "
                "first_set_no bigint, last_set_no bigint")
    return out.select("submission_id", "accepted", "order_count", "line_count",
                      "first_set_no", "last_set_no")


def run_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    """Intake over the submissions table read as a stream, until it is drained."""
    from ledgerline.sources.tables import Tables, table_path
    base = scratch_folder(spark, "intake-stream")
    query = start_intake_stream(spark, f"{table_path(root, 'submissions')}*", f"{base}/store",
                                f"{base}/checkpoint", Tables(spark, root).staged_header,
                                available_now=True)
    query.awaitTermination()
    return intake_outcomes(spark, f"{base}/store")
