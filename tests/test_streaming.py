"""Streaming jobs: any batch order and size, a stop and restart, and the final tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from deskpulse.plans import incremental, incremental_sql
from deskpulse.sources.schemas import RAW_SCHEMAS
from deskpulse.streaming import monitor, state, streaming_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import RAW_TABLES, duck_for


def _split_source(src: str, parts: int) -> tuple[str, list[str]]:
    """A source folder whose update rows are cut into shuffled files of uneven size."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in RAW_TABLES:
        if t != "ticket_updates" and os.path.exists(os.path.join(src, f"{t}.parquet")):
            os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src, "ticket_updates.parquet"))
    # Reverse the export order and cut uneven slices, so late rows arrive first.
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    bounds = sorted({0, table.num_rows, *[(table.num_rows * i * i) // (parts * parts) for i in range(1, parts)]})
    staged = os.path.join(root, "pending")
    os.makedirs(staged)
    files = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        path = os.path.join(staged, f"batch-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        files.append(path)
    os.makedirs(os.path.join(root, "ticket_updates"))
    return root, files


def _updates(root: str) -> str:
    return os.path.join(root, "ticket_updates")


def _release(root: str, files: list[str]) -> None:
    for f in files:
        os.rename(f, os.path.join(root, "ticket_updates", os.path.basename(f)))


def test_ticket_state_survives_restart_in_any_order(spark, sf0001, work_dir):
    root, files = _split_source(sf0001, 5)
    job_dir = os.path.join(work_dir, "job")
    _release(root, files[:2])
    state.StreamingTicketState(spark, root, job_dir, updates_dir=_updates(root)).run(max_files_per_trigger=1)
    _release(root, files[2:])
    # A new object on the same folders resumes from the checkpoint.
    job = state.StreamingTicketState(spark, root, job_dir, updates_dir=_updates(root))
    job.run(max_files_per_trigger=2)
    want = rows_of_duck(duck_for(sf0001), streaming_sql.STREAMING_TICKET_STATE_SQL)
    assert_same_rows(rows_of_spark(job.ticket_state()), want, "ticket state")
    # Replaying a finished stream changes nothing.
    job.run()
    assert_same_rows(rows_of_spark(job.ticket_state()), want, "ticket state after rerun")


def test_close_pressure_after_batches(spark, sf0001, work_dir):
    root, files = _split_source(sf0001, 3)
    _release(root, files)
    job = state.StreamingTicketState(
        spark, root, os.path.join(work_dir, "job"), with_close_counts=True, updates_dir=_updates(root)
    )
    job.run(max_files_per_trigger=1)
    want = rows_of_duck(duck_for(sf0001), streaming_sql.STREAMING_CLOSE_PRESSURE_SQL)
    assert_same_rows(rows_of_spark(job.close_volume()), want, "close pressure")


def test_export_monitor_with_replayed_batch(spark, sf0001, work_dir):
    root, files = _split_source(sf0001, 4)
    _release(root, files)
    mon = monitor.ExportMonitor(spark, root, os.path.join(work_dir, "job"), updates_dir=_updates(root))
    mon.run(max_files_per_trigger=1)
    # Handling a batch again (as after a failure before commit) must not double count.
    batch = spark.read.parquet(os.path.join(root, "ticket_updates", os.path.basename(files[0])))
    mon.handle_batch(batch, 0)
    want = rows_of_duck(duck_for(sf0001), streaming_sql.STREAMING_EXPORT_MONITOR_SQL)
    assert_same_rows(rows_of_spark(mon.result()), want, "export monitor")


def test_incremental_refresh_equals_rebuild_and_rerun_is_stable(spark, sf0001, work_dir):
    mart = incremental.FctTicketsMart(spark, sf0001, os.path.join(work_dir, "mart"))
    mart.build()
    updates = mart.models.sources.ticket_updates
    mart.apply(updates)
    want = rows_of_duck(duck_for(sf0001), incremental_sql.INCREMENTAL_REFRESH_FCT_TICKETS_SQL)
    assert_same_rows(rows_of_spark(mart.read_mart()), want, "refreshed mart")
    mart.apply(updates)
    assert_same_rows(rows_of_spark(mart.read_mart()), want, "mart after rerun")


def _tiny_source(spark, src, updates, closes=()):
    """Made-up rows: ticket 1 alone in January 2025, ticket 2 alone in February."""
    tickets = [(1, "a@x.example", "A", "s", "open", "low", 45673.0, None, None, None),
               (2, "b@x.example", "B", "s", "open", "low", 45700.0, None, None, None)]
    empty = {"partners": [], "entities": [], "investors": [], "relationship_managers": [], "partner_label_map": []}
    for name, rows in {"tickets": tickets, "ticket_updates": updates, "fund_closes": list(closes), **empty}.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(os.path.join(src, f"{name}.parquet"))
    return src


EXPORTED = dt.datetime(2025, 4, 1)
MOVED = (1, "a@x.example", "A", "s", "open", "low", 45720.0, None, None, None, EXPORTED)
NOW_INTERNAL = (1, "a@northgate.example", "A", "s", "open", "low", 45673.0, None, None, None, EXPORTED)
CLOSES = [("c1", "f", "F", None, 1, 45680.0, "completed", 1.0), ("c2", "f", "F", None, 2, 45730.0, "upcoming", 1.0)]


@pytest.mark.parametrize(("update", "mart_months", "state_ids"), [(MOVED, [(1, 3), (2, 2)], [1, 2]), (NOW_INTERNAL, [(2, 2)], [1, 2])])
def test_refresh_empties_a_month_without_touching_others(spark, work_dir, update, mart_months, state_ids):
    src = _tiny_source(spark, os.path.join(work_dir, "src"), [update])
    mart = incremental.FctTicketsMart(spark, src, os.path.join(work_dir, "mart"))
    mart.build()
    february = lambda: {f for f in glob.glob(f"{work_dir}/mart/*/ticket_month=2025-02*/*.parquet")}
    before = february()
    mart.apply(mart.models.sources.ticket_updates)
    assert sorted((r.ticket_id, r.ticket_month.month) for r in mart.read_mart().collect()) == mart_months
    assert sorted(r.ticket_id for r in mart.read_state().collect()) == state_ids
    assert before and february() == before


def test_a_refresh_shuffles_no_rows_by_month(spark, work_dir, monkeypatch):
    src = _tiny_source(spark, os.path.join(work_dir, "src"), [MOVED])
    mart = incremental.FctTicketsMart(spark, src, os.path.join(work_dir, "mart"))
    mart.build()
    plans, write = [], incremental.overwrite_partitions

    def noted(df, path, columns):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, columns)

    monkeypatch.setattr(incremental, "overwrite_partitions", noted)
    mart.apply(mart.models.sources.ticket_updates)
    assert len(plans) == 2 and not any("REBALANCE" in p for p in plans)


def test_slots_find_all_rows_of_their_tickets(spark):
    rows = spark.range(-500, 3000).selectExpr("id AS ticket_id").unionByName(spark.sql("SELECT CAST(NULL AS LONG) AS ticket_id"))
    slots = incremental.slots_of(spark.range(-500, 3000, 7).selectExpr("id AS _id").unionByName(rows.where("ticket_id IS NULL").toDF("_id")))
    inside = {r.ticket_id for r in incremental.in_slots(rows, slots).collect()}
    outside = {r.ticket_id for r in incremental.in_slots(rows, slots, inside=False).collect()}
    assert inside >= set(range(-500, 3000, 7)) and None in outside
    assert len(inside) < 600 and not inside & outside and len(inside) + len(outside) == 3501


@pytest.mark.parametrize("stop_at", ["fct_tickets", "ticket_state", "daily_counts", "volume"])
def test_close_counts_after_a_stop_at_any_write(spark, work_dir, monkeypatch, stop_at):
    src = _tiny_source(spark, os.path.join(work_dir, "src"), [MOVED], CLOSES)
    job = state.StreamingTicketState(spark, src, os.path.join(work_dir, "job"), with_close_counts=True)
    job.initialise()
    batch = spark.read.parquet(os.path.join(src, "ticket_updates.parquet"))
    write = incremental.overwrite_partitions

    def stops(df, path, columns):
        if path.endswith(stop_at):
            raise OSError("made-up fault")
        write(df, path, columns)

    def no_volume():
        raise OSError("made-up fault")

    with monkeypatch.context() as m:
        m.setattr(incremental, "overwrite_partitions", stops)
        m.setattr(state, "overwrite_partitions", stops)
        if stop_at == "volume":
            m.setattr(job, "_write_volume", no_volume)
        with pytest.raises(OSError, match="made-up"):
            job.handle_batch(batch, 0)
    job.handle_batch(batch, 0)
    counts = {r.close_id: r.tickets_30d_before_close_all_partners for r in job.close_volume().collect()}
    assert counts == {"c1": 0, "c2": 2}


def test_updates_in_a_folder_count_like_a_file(spark, sf0001, work_dir):
    src = os.path.join(work_dir, "src")
    os.makedirs(src)
    for t in RAW_TABLES:
        if t != "ticket_updates" and os.path.exists(os.path.join(sf0001, f"{t}.parquet")):
            os.symlink(os.path.join(sf0001, f"{t}.parquet"), os.path.join(src, f"{t}.parquet"))
    updates = spark.read.parquet(os.path.join(sf0001, "ticket_updates.parquet"))
    updates.repartition(3).write.parquet(os.path.join(src, "ticket_updates.parquet"))
    for job in (state.streaming_ticket_state, monitor.streaming_export_monitor):
        assert_same_rows(rows_of_spark(job(spark, src)), rows_of_spark(job(spark, sf0001)), job.__name__)


def test_lost_tables_are_not_rebuilt_behind_a_checkpoint(spark, work_dir):
    src = _tiny_source(spark, os.path.join(work_dir, "src"), [MOVED])
    job = state.StreamingTicketState(spark, src, os.path.join(work_dir, "job"))
    job.run()
    job.ready_path += "_elsewhere"
    with pytest.raises(RuntimeError, match="work folder"):
        job.run()


def test_refresh_rebuilds_in_full_when_a_platform_table_changes(spark, sf0001, work_dir):
    from pyspark.sql import functions as F

    src = os.path.join(work_dir, "src")
    os.makedirs(src)
    for t in RAW_TABLES:
        if t != "partners" and os.path.exists(os.path.join(sf0001, f"{t}.parquet")):
            os.symlink(os.path.join(sf0001, f"{t}.parquet"), os.path.join(src, f"{t}.parquet"))
    partners = spark.read.parquet(os.path.join(sf0001, "partners.parquet"))
    partners.write.parquet(os.path.join(src, "partners.parquet"))
    mart = incremental.FctTicketsMart(spark, src, os.path.join(work_dir, "mart"))
    mart.build()
    # Rename every partner after the build; months without updates must change too.
    renamed = spark.read.parquet(os.path.join(sf0001, "partners.parquet")).withColumn(
        "partner_name", F.concat(F.lit("Renamed "), F.col("partner_name"))
    )
    renamed.write.mode("overwrite").parquet(os.path.join(src, "partners.parquet"))
    fresh = incremental.FctTicketsMart(spark, src, os.path.join(work_dir, "mart"))
    fresh.apply(fresh.models.sources.ticket_updates)
    names = {r.partner_name for r in fresh.read_mart().where("partner_resolution_source = 'email_match'")
             .select("partner_name").distinct().collect()}
    assert names and all(n is None or n.startswith("Renamed ") for n in names)


def test_a_stream_of_states_keeps_no_mart(spark, sf0001, work_dir):
    assert state.streaming_ticket_state(spark, sf0001, work_dir=work_dir).count() > 0
    tables = os.listdir(os.path.join(work_dir, "tables"))
    assert "ticket_state" in tables and "fct_tickets" not in tables
