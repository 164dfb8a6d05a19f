"""Each job against its independently written DuckDB SQL.

On the sf0.01 tables, and on the small ``odd`` copy whose rows carry NULLs,
repeats and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, duck_for
from tests.registry import WITH_SQL

STREAMING = {"streaming_ticket_state", "streaming_close_pressure", "streaming_export_monitor",
             "incremental_refresh_fct_tickets", "dim_requesters_changes", "label_map_csv", "mart_roundtrip"}
BATCH = [c for c in WITH_SQL if c[0] not in STREAMING]


@pytest.mark.parametrize("name,job,sql", BATCH, ids=[c[0] for c in BATCH])
def test_job_matches_sql(spark, sf001, duck001, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck001, sql), name)


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name,job,sql", WITH_SQL, ids=[c[0] for c in WITH_SQL])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck_odd, sql), name)


ZONE_SENSITIVE = {"stage_tickets", "fct_tickets", "fct_ticket_volume_by_close", "requester_bursts",
                  "ticket_backlog_daily", "weekly_ticket_volume", "signup_cohort_tickets"}


@pytest.mark.parametrize("name,job,sql", [c for c in BATCH if c[0] in ZONE_SENSITIVE],
                         ids=sorted(ZONE_SENSITIVE, key=[c[0] for c in BATCH].index))
def test_results_do_not_depend_on_session_time_zone(spark, sf001, duck001, name, job, sql):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck001, sql), name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
