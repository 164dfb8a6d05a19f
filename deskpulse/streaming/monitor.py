"""Streaming monitor of the ticket export: per export day, rows, tickets, new tickets and repeats.

Every micro-batch is first logged, partitioned by export date and batch id
(a replayed batch overwrites its own partition, so nothing is counted twice).
The figures of the export dates the batch touched are then recomputed from
the log and their partitions replaced, so late, out-of-order rows land in the
right day whenever they arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.config import DEFAULT_SETTINGS, Settings
from deskpulse.operators.joins import bounded_broadcast
from deskpulse.sources import Sources, new_run_dir, overwrite_partitions
from deskpulse.sources.schemas import TICKET_UPDATES
from deskpulse.streaming.source import run_available, update_batches

# Ticket ids of the updated days that are broadcast at most.
BROADCAST_IDS = 500_000
RAW_UPDATE_COLUMNS = tuple(f.name for f in TICKET_UPDATES.fields)


def export_day_stats(rows: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Per calendar date of ``exported_at``: rows, distinct tickets, new tickets, exact repeats.

    ``known_ids`` holds the ticket ids of the main export (column ``ticket_id``).
    """
    dated = rows.withColumn("export_date", F.col("exported_at").cast("date"))
    base = dated.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ticket_id").alias("distinct_tickets")
    )
    distinct_rows = (
        dated.select("export_date", *RAW_UPDATE_COLUMNS).distinct().groupBy(F.col("export_date").alias("_d1"))
        .agg(F.count(F.lit(1)).alias("_distinct_rows"))
    )
    ids = dated.select(F.col("export_date").alias("_d2"), "ticket_id").distinct()
    # The export is cut to these ids first: a small batch is sent to it, not the export to the batch.
    sought = bounded_broadcast(ids.select("ticket_id").distinct(), BROADCAST_IDS)
    present = known_ids.select("ticket_id").join(sought, "ticket_id", "left_semi").distinct()
    new_ids = ids.join(present, "ticket_id", "left_anti")
    new = new_ids.groupBy("_d2").agg(F.count(F.lit(1)).alias("new_tickets"))
    out = base.join(distinct_rows, base.export_date.eqNullSafe(distinct_rows._d1), "left").join(
        new, base.export_date.eqNullSafe(new._d2), "left"
    )
    return out.select(
        "export_date",
        "rows",
        "distinct_tickets",
        F.coalesce(F.col("new_tickets"), F.lit(0)).cast("long").alias("new_tickets"),
        (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("repeated_rows"),
    )


class ExportMonitor:
    """Keeps the per-day export figures current from the stream of update batches."""

    def __init__(self, spark: SparkSession, source_dir: str, work_dir: str, updates_dir: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.updates_dir = updates_dir
        self.sources = Sources(spark, source_dir)
        self.log_path = os.path.join(work_dir, "tables", "update_log")
        self.stats_path = os.path.join(work_dir, "tables", "export_day_stats")
        self.checkpoint_dir = os.path.join(work_dir, "checkpoint")

    def _read_log(self) -> DataFrame:
        schema = T.StructType(
            list(TICKET_UPDATES.fields)
            + [T.StructField("export_date", T.DateType()), T.StructField("batch_id", T.LongType())]
        )
        return self.spark.read.schema(schema).parquet(self.log_path)

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        logged = batch.select(*RAW_UPDATE_COLUMNS).withColumn(
            "export_date", F.col("exported_at").cast("date")
        ).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(logged, self.log_path, ("export_date", "batch_id"))
        log = self._read_log()
        touched = log.where(F.col("batch_id") == batch_id).select("export_date").distinct()
        rows = log.join(touched, "export_date", "left_semi").select(*RAW_UPDATE_COLUMNS)
        stats = export_day_stats(rows, self.sources.tickets)
        overwrite_partitions(stats.withColumn("_p", F.col("export_date")), self.stats_path, ("_p",))

    def run(self, max_files_per_trigger: int | None = None) -> None:
        stream = update_batches(self.spark, self.source_dir, self.updates_dir, max_files_per_trigger)
        run_available(stream, self.handle_batch, self.checkpoint_dir)

    def result(self) -> DataFrame:
        schema = "export_date date, rows bigint, distinct_tickets bigint, new_tickets bigint, repeated_rows bigint"
        return self.spark.read.schema(schema + ", _p date").parquet(self.stats_path).drop("_p")


def streaming_export_monitor(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Stream the update batches and return the per-export-day figures once all are in."""
    monitor = ExportMonitor(spark, source_dir, new_run_dir(spark, "streaming_export_monitor"))
    monitor.run()
    return monitor.result()
