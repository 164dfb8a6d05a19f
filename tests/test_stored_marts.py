"""Published marts survive stopped writes, reports share stored marts, and refreshes read few months."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS
from deskpulse.operators import exports
from deskpulse.operators.exports import upsert_ticket_updates
from deskpulse.plans.incremental import FctTicketsMart
from deskpulse.plans import marts, nightly
from deskpulse.plans.models import SupportModels
from deskpulse.sources import gathered_by, publish_mart, read_mart, writers
from deskpulse.sources.schemas import TICKET_UPDATES, TICKETS
from tests.compare import assert_same_rows, rows_of_spark


def test_a_stopped_write_leaves_the_mart_before(spark, work_dir):
    path = os.path.join(work_dir, "mart")
    with pytest.raises(FileNotFoundError):
        read_mart(spark, path)
    publish_mart(spark.range(5), path)
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_mart(broken, path)
    assert read_mart(spark, path).count() == 5
    assert publish_mart(spark.range(3), path).count() == read_mart(spark, path).count() == 3


def test_reports_store_each_mart_once_for_the_same_exports(spark, sf0001, work_dir):
    first, second = SupportModels(spark, sf0001).fct_tickets, SupportModels(spark, sf0001).fct_tickets
    assert first.inputFiles() == second.inputFiles() and "stored_marts" in first.inputFiles()[0]
    inline = SupportModels(spark, sf0001, replace(DEFAULT_SETTINGS, store_marts=False)).fct_tickets
    assert not any("stored_marts" in f for f in inline.inputFiles()) and inline.dtypes == first.dtypes
    other = SupportModels(spark, sf0001, replace(DEFAULT_SETTINGS, internal_domains=("nobody.example",))).fct_tickets
    assert other.count() > first.count() == inline.count()
    # A changed export has marts of its own.
    copy = os.path.join(work_dir, "tickets")
    spark.read.parquet(f"{sf0001}/tickets.parquet").limit(50).write.parquet(copy)
    assert SupportModels(spark, sf0001, paths={"tickets": copy}).fct_tickets.count() <= 60


def test_a_batch_reads_only_the_months_of_its_tickets(spark, sf0001, work_dir):
    mart = FctTicketsMart(spark, sf0001, work_dir)
    mart.build()
    state = mart.read_state()
    wanted = state.where("ticket_month = TIMESTAMP_NTZ '2024-03-01'").limit(5).select(F.col("ticket_id").alias("_id"))
    ids = spark.createDataFrame(wanted.collect(), wanted.schema)
    found = mart.stored_rows(ids)
    assert {r.ticket_id for r in found.collect()} == {r._id for r in ids.collect()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "requester_email" in line]
    assert scans and all("PartitionFilters: []" not in line and "2024-03-01" in line for line in scans)


def test_a_large_month_is_written_by_several_tasks(spark, work_dir):
    rows = spark.range(400_000).select(F.lit("2025-01").alias("month"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    small = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        stored = publish_mart(gathered_by(rows.repartition(6), "month"), os.path.join(work_dir, "months"), ("month",))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", small)
    assert stored.count() == 400_000 and len(stored.inputFiles()) > 1


def test_monthly_marts_are_written_without_a_shuffle_by_month(spark, sf0001, work_dir, monkeypatch):
    plans, publish = {}, marts.publish_mart

    def noted(df, path, partition_by=()):
        if partition_by:
            plans[path] = df._jdf.queryExecution().executedPlan().toString()
        return publish(df, path, partition_by)

    monkeypatch.setattr(marts, "publish_mart", noted)
    monkeypatch.setattr(nightly, "publish_mart", noted)
    marts.mart_roundtrip(spark, sf0001)
    nightly.publish_marts(SupportModels(spark, sf0001), work_dir)
    assert len(plans) == 2 and not any("REBALANCE" in p for p in plans.values())


def test_only_tickets_with_several_rows_are_sent_to_be_merged(spark, monkeypatch):
    # Made-up tickets: 1000 with one row each, 1 repeated, 2 updated, and two rows without an id.
    row = lambda i, subject=None: tuple({"ticket_id": i, "subject": subject}.get(c) for c in exports.RAW_TICKET_COLUMNS)
    tickets = spark.createDataFrame([row(i) for i in range(1, 1001)] + [row(1), row(None), row(None)], TICKETS)
    updates = spark.createDataFrame([(*row(2, "new"), datetime(2026, 1, 1)), (*row(2000), datetime(2026, 1, 1))], TICKET_UPDATES)
    sent, latest = [], exports.latest_versions
    monkeypatch.setattr(exports, "latest_versions", lambda rows: sent.append(rows.count()) or latest(rows))
    merged = upsert_ticket_updates(tickets, updates).select("ticket_id", "subject").collect()
    assert sent[0] < 20
    expected = [(i, "new" if i == 2 else None) for i in range(1, 1001)] + [(2000, None), (None, None)]
    assert_same_rows([tuple(r) for r in merged], expected)


def test_partitioned_tables_are_written_without_sorting_whole_rows(spark, work_dir, monkeypatch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    seen, writer = [], writers.table_writer
    monkeypatch.setattr(writers, "table_writer", lambda df: seen.append(int(spark.conf.get(name))) or writer(df))
    rows = spark.range(1000).withColumn("part", F.col("id") % 100)
    assert writers.write_mart(rows, f"{work_dir}/a", ("part",)).distinct().count() == 1000
    writers.overwrite_partitions(rows.where("part < 3 AND id < 500"), f"{work_dir}/a", ("part",))
    assert spark.read.parquet(f"{work_dir}/a").distinct().count() == 985
    assert publish_mart(rows, f"{work_dir}/b", ("part",)).distinct().count() == 1000
    assert len(seen) == 3 and min(seen) > 0 and spark.conf.get(name) == "0"


def test_the_merged_export_is_sent_once_and_stored_once(spark, sf0001):
    m = SupportModels(spark, sf0001)
    merged = upsert_ticket_updates(m.sources.tickets, m.sources.ticket_updates)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    # Rows of tickets that have several are shuffled once. Ids and their slots are planned for both halves and run once.
    assert plan.count("Exchange hashpartitioning") == 1 + 2 * 2
    again = SupportModels(spark, sf0001).merged_tickets
    assert m.merged_tickets.inputFiles() == again.inputFiles() and "stored_marts" in again.inputFiles()[0]
    assert_same_rows(rows_of_spark(again), rows_of_spark(merged.drop("exported_at")))
