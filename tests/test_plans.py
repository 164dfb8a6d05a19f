"""Physical plans: no Python evaluation and no all-pairs joins in any job."""

from __future__ import annotations

from dataclasses import replace

import pytest

from deskpulse.config import DEFAULT_SETTINGS, TICKET_PRIORITIES, TICKET_STATUSES
from deskpulse.operators import quality
from deskpulse.plans import analysis, service
from deskpulse.plans.models import SupportModels
from tests.registry import WITH_SQL

WRITES_TABLES = {"check_unique", "check_not_null", "check_accepted_values", "check_suite",
                 "incremental_refresh_fct_tickets", "streaming_ticket_state", "streaming_close_pressure",
                 "streaming_export_monitor", "label_map_csv", "mart_roundtrip", "dim_requesters", "fct_tickets",
                 "fct_ticket_volume_by_close", "quarantine_bad_tickets", "ticket_version_history"}
# Marts are built within each job, so that its whole plan is seen.
INLINE = replace(DEFAULT_SETTINGS, store_marts=False)
JOBS = [(n, j) for n, j, _ in WITH_SQL if n not in WRITES_TABLES] + [
    ("resolution_percentiles_approx", analysis.resolution_percentiles_approx),
    ("distinct_requesters_approx", analysis.distinct_requesters_approx),
    ("heavy_requesters_approx", analysis.heavy_requesters_approx),
    ("ticket_volume_forecast", analysis.ticket_volume_forecast),
    ("ticket_topic_classifier", analysis.ticket_topic_classifier),
    ("close_forecast_backtest", service.close_forecast_backtest),
    ("requester dimension", lambda *a: SupportModels(*a).dim_requesters),
    ("ticket mart", lambda *a: SupportModels(*a).fct_tickets),
    ("close counts", lambda *a: SupportModels(*a).fct_ticket_volume_by_close),
    ("quarantine reasons", lambda *a: quality.quarantine_reasons(
        SupportModels(*a).staged_tickets, TICKET_STATUSES, TICKET_PRIORITIES)),
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
ALL_PAIRS = ("BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_is_jvm_side_and_pairs_nothing(spark, sf0001, name, job):
    plan = job(spark, sf0001, INLINE)._jdf.queryExecution().executedPlan().toString()
    for node in PYTHON_NODES + ALL_PAIRS:
        assert node not in plan, f"{name} plans a {node}"
