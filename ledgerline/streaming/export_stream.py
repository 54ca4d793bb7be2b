"""Continuous export: run the order export at start and then on a fixed interval.

The stream is only a clock. Every trigger re-reads the whole staging tables and the
ledger and exports whatever is pending, so a set whose files failed to write is retried
on the next trigger, and sets already in the ledger are never exported again, also
after a restart from the checkpoint. New staging files fire a trigger; a rate source
keeps triggers coming during quiet periods so failed sets are still retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.export import export_orders, read_ledger, with_file_texts
from ledgerline.schemas import schema_of
from ledgerline.session import scratch_folder

DEFAULT_INTERVAL_MINUTES = 30


def start_export_stream(spark: SparkSession, staged_header_path: str, staged_line_path: str,
                        out_dir: str, ledger_path: str, checkpoint: str,
                        interval_minutes: int = DEFAULT_INTERVAL_MINUTES,
                        available_now: bool = False, retry_when_quiet: bool = True
                        ) -> StreamingQuery:
    """Start the export clock over the staging header files under ``staged_header_path``."""
    if interval_minutes < 1:
        raise ValueError("the export interval is at least one minute")

    def staging() -> tuple[DataFrame, DataFrame]:
        return (spark.read.schema(schema_of("staged_header")).parquet(staged_header_path),
                spark.read.schema(schema_of("staged_line")).parquet(staged_line_path))

    def export(_tick: DataFrame, batch_id: int) -> None:
        export_orders(*staging(), out_dir, ledger_path, batch_id)

    ticks = spark.readStream.schema(schema_of("staged_header")).parquet(staged_header_path) \
        .select(F.lit(1).alias("tick"))
    if retry_when_quiet and not available_now:
        rate = spark.readStream.format("rate").option("rowsPerSecond", 1).load() \
            .select(F.lit(1).alias("tick"))
        ticks = ticks.unionByName(rate)
    writer = (ticks.writeStream
              .foreachBatch(export)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=f"{int(interval_minutes)} minutes")
    return writer.start()


def exported_sets(spark: SparkSession, ledger_path: str, out_dir: str) -> DataFrame:
    """Every exported set with its two files and their texts.

    The ledger says which sets were exported and the files say what was written, so a stop
    at any point of a trigger loses no set here.
    """
    ledger = read_ledger(spark, ledger_path)
    named = ledger.select("import_set_no", *[
        F.concat(F.lit(start), F.col("import_set_no"), F.lit(".txt")).alias(name)
        for start, name in (("SOH", "header_file"), ("SOL", "lines_file"))])
    return with_file_texts(named, out_dir).select(
        "import_set_no", "header_file", "lines_file", "header_text", "lines_text")


def run_export_stream(spark: SparkSession, root: str) -> DataFrame:
    """Export over the staging tables read as a stream, until they are drained."""
    from ledgerline.sources.tables import table_path
    base = scratch_folder(spark, "export-stream")
    query = start_export_stream(spark, f"{table_path(root, 'staged_header')}*",
                                table_path(root, "staged_line"), f"{base}/files",
                                f"{base}/ledger", f"{base}/checkpoint",
                                available_now=True)
    query.awaitTermination()
    return exported_sets(spark, f"{base}/ledger", f"{base}/files")
