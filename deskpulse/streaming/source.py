"""The stream of ticket export batches.

Batches arrive as Parquet files, normally one file per batch in a folder of
their own (``updates_dir``). Without one, the stream reads
``ticket_updates.parquet`` beside the other exports, be it a file or a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.sources.schemas import TICKET_UPDATES


def update_batches(
    spark: SparkSession,
    source_dir: str,
    updates_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    name: str = "ticket_updates",
) -> DataFrame:
    """A streaming DataFrame of raw update rows, read with the explicit schema."""
    reader = spark.readStream.schema(TICKET_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream takes a single file only by a pattern; this one matches just the name.
    return reader.parquet(updates_dir or f"{source_dir}/{name}.parque[t]")


def run_available(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    """Process everything available now in micro-batches, then stop.

    ``handler(batch_df, batch_id)`` must be idempotent: after a stop, Spark
    replays an uncommitted batch with the same id from the checkpoint.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
