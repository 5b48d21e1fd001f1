"""Streaming model inference on feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from propensa.jobs.boosted_model import compute_raw_scores
from propensa.ml.bundle import load_model
from propensa.sources import files
from propensa.streaming.feeds import run_stream


def append_scores(
    stream_df: DataFrame,
    model_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append the saved model's scores to a Parquet directory and return all scores written so far.

    Each micro-batch writes its own partition, so a restart neither loses nor duplicates scores.
    Batches are scored like static tables, including the handling of skewed categories when their
    lookup table is large. Score bands are omitted because they depend on the whole population.
    """
    spark = stream_df.sparkSession
    model = load_model(spark, model_path)
    schema = compute_raw_scores(
        model, spark.read.schema(stream_df.schema).parquet()
    ).schema

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{output_dir}/batch={batch_id}"
        if not files.is_complete(spark, batch_dir):
            compute_raw_scores(model, batch_df).write.mode("overwrite").parquet(
                batch_dir
            )
            files.mark_complete(spark, batch_dir)

    run_stream(
        stream_df.writeStream.foreachBatch(write_batch), output_dir, trigger_interval
    )
    completed_ids = files.complete_partitions(spark, output_dir, "batch")
    return spark.read.schema(schema).parquet(
        *(f"{output_dir}/batch={batch_id}" for batch_id in completed_ids)
    )
