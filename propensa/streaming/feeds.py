"""File stream sources and helpers for running streaming queries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from propensa.sources import files

# Approximate limit on the bytes read per micro-batch, regardless of the backlog.
BATCH_BYTES = 8 * 1024**3
MAX_FILE_ROWS = 5_000_000


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(input_dir)
    )


def replay(
    history_df: DataFrame,
    landing_dir: str,
    min_batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Seed a landing directory from a table and stream it in at least ``min_batches`` batches.

    This backfills a new stream regardless of the table's file layout. Rows are copied without a
    shuffle, since no job depends on their order. New files can be added to the directory later.
    """
    spark = history_df.sparkSession
    rows_per_file = min(math.ceil(history_df.count() / min_batches), MAX_FILE_ROWS)
    history_df.write.option("maxRecordsPerFile", rows_per_file).parquet(landing_dir)
    target_bytes = math.ceil(files.size_in_bytes(spark, landing_dir) / min_batches)
    return read_file_stream(
        spark, landing_dir, history_df.schema, min(target_bytes, batch_bytes)
    )


def run_stream(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Process all available data and return, or run in the background given a trigger interval.

    The checkpoint is stored inside ``output_dir`` so that it always stays with the output. A later
    call resumes where this one finished or was stopped.
    """
    writer = writer.option("checkpointLocation", f"{output_dir}/_progress")
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
