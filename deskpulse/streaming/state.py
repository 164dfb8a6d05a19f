"""Streaming ticket state and per-close pressure counts.

Each micro-batch of update rows is merged into the stored ticket state
month by month (``FctTicketsMart.apply``): per ticket the distinct rows with
the newest ``exported_at`` win, so rows may arrive in any order and a late row
never replaces a newer version. For the close counts, the touched months of
the daily (partner, day) aggregates are rebuilt from the refreshed mart and
the per-close counts are recomputed from those small daily rows.

Every batch handler is idempotent, so a batch replayed after a restart, or a
batch that stopped half-way, leaves the same tables as one clean run. Spark's
checkpoint records which batches are committed, so none is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS, Settings
from deskpulse.operators.lookback import daily_counts_with_totals, ticket_volume_by_close
from deskpulse.plans.incremental import MONTH, FctTicketsMart, read_months, with_markers
from deskpulse.sources import gathered_by, is_written, new_run_dir, overwrite_partitions, publish_mart, read_mart
from deskpulse.streaming.source import run_available, update_batches


class StreamingTicketState:
    """Ticket state (and optionally the ticket mart and close counts) kept current from a stream."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        work_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        with_close_counts: bool = False,
        updates_dir: str | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.updates_dir = updates_dir
        self.work_dir = work_dir
        self.with_close_counts = with_close_counts
        paths = {"ticket_updates": updates_dir} if updates_dir else None
        self.mart = FctTicketsMart(spark, source_dir, os.path.join(work_dir, "tables"), settings, paths)
        self.checkpoint_dir = os.path.join(work_dir, "checkpoint")
        self.ready_path = os.path.join(work_dir, "tables", "ready")
        self.daily_path = os.path.join(work_dir, "tables", "daily_counts")
        self.volume_path = os.path.join(work_dir, "tables", "fct_ticket_volume_by_close")

    # starting state ------------------------------------------------------
    def _has_checkpoint(self) -> bool:
        try:
            self.spark.read.text(os.path.join(self.checkpoint_dir, "metadata"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def initialise(self) -> None:
        """Build the starting tables from the export unless a previous run already did."""
        if is_written(self.spark, self.ready_path):
            return
        if self._has_checkpoint():
            raise RuntimeError(f"{self.checkpoint_dir} marks updates as done, but their tables are gone; use a new work folder")
        if not self.with_close_counts:
            self.mart.build_state()
        else:
            self.mart.build()
            self._rebuild_daily()
            self._write_volume()
        self.spark.range(1).write.mode("overwrite").parquet(self.ready_path)

    # per batch -----------------------------------------------------------
    @staticmethod
    def _daily_of(fct: DataFrame) -> DataFrame:
        daily = daily_counts_with_totals(fct)
        return daily.withColumn(MONTH, F.trunc("_day", "month").cast("timestamp_ntz"))

    def _read_daily(self) -> DataFrame:
        schema = self._daily_of(self.mart.read_mart().limit(0)).schema
        return read_months(self.spark, self.daily_path, schema)

    def _rebuild_daily(self) -> None:
        daily = with_markers(self._daily_of(self.mart.read_mart()))
        gathered_by(daily, MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(self.daily_path)

    def _write_volume(self) -> None:
        m = self.mart.models
        volume = ticket_volume_by_close(
            m.staged_fund_closes, None, m.staged_partners, m.as_of, m.settings.window_days,
            daily=self._read_daily().drop(MONTH),
        )
        publish_mart(volume, self.volume_path)

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.with_close_counts:
            self.mart.apply(batch, with_mart=False)
            return
        # Each step can be repeated: the batch's months and the fingerprint of the
        # platform tables outlast a stop, and the fingerprint is renewed last.
        rebuild = self.mart.fingerprint_changed()
        months = self.mart.apply(batch, touched_path=os.path.join(self.work_dir, "tables", "touched", f"batch_{batch_id}"))
        if rebuild:
            self._rebuild_daily()
        else:
            daily = with_markers(self._daily_of(self.mart.read_mart_months(months)), months)
            overwrite_partitions(gathered_by(daily, MONTH), self.daily_path, (MONTH,))
        self._write_volume()
        if rebuild:
            self.mart.write_fingerprint()

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Consume every batch available now, resuming from the checkpoint."""
        self.initialise()
        stream = update_batches(self.spark, self.source_dir, self.updates_dir, max_files_per_trigger)
        run_available(stream, self.handle_batch, self.checkpoint_dir)

    # results ---------------------------------------------------------------
    def ticket_state(self) -> DataFrame:
        return self.mart.read_state().drop(MONTH)

    def close_volume(self) -> DataFrame:
        return read_mart(self.spark, self.volume_path)


def streaming_ticket_state(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, work_dir: str | None = None
) -> DataFrame:
    """Stream the update batches into the ticket state; return the state after the stream."""
    job = StreamingTicketState(spark, source_dir, work_dir or new_run_dir(spark, "streaming_ticket_state"), settings)
    job.run()
    return job.ticket_state()


def streaming_close_pressure(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, work_dir: str | None = None
) -> DataFrame:
    """Stream the update batches and keep the per-close 30-day counts current."""
    job = StreamingTicketState(
        spark, source_dir, work_dir or new_run_dir(spark, "streaming_close_pressure"), settings, with_close_counts=True
    )
    job.run()
    return job.close_volume()
