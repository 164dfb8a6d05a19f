"""Every job that has reference SQL, as (name, job, sql) triples."""

from __future__ import annotations

from deskpulse.plans import (
    analysis,
    analysis_sql,
    incremental,
    incremental_sql,
    marts,
    marts_sql,
    nightly,
    nightly_sql,
    reports,
    reports_sql,
    service,
    service_sql,
)
from deskpulse.streaming import monitor, state, streaming_sql


def _pairs(job_module, sql_module, names):
    return [(n, getattr(job_module, n), getattr(sql_module, n.upper() + "_SQL")) for n in names]


WITH_SQL = (
    _pairs(marts, marts_sql, [
        "stage_tickets", "stage_partners", "stage_relationship_managers", "stage_investors", "stage_entities",
        "stage_fund_closes", "stage_ticket_updates", "load_partner_label_map", "latest_requester_name",
        "dim_requesters", "fct_tickets", "fct_ticket_volume_by_close",
    ])
    + _pairs(nightly, nightly_sql, [
        "check_unique", "check_not_null", "check_accepted_values", "check_relationships", "check_suite",
    ])
    + _pairs(reports, reports_sql, [
        "top_investors", "investor_topics", "resolution_by_partner", "upcoming_closes", "ticket_tags",
        "investor_support_summary", "requester_mix", "label_coverage", "source_freshness",
        "tag_counts_by_requester_type",
    ])
    + _pairs(analysis, analysis_sql, [
        "dedupe_ticket_export", "duplicate_ticket_versions", "upsert_ticket_updates", "ticket_version_history", "quarantine_bad_tickets",
        "ticket_date_anomalies", "email_collisions", "label_email_conflicts", "label_partner_votes",
        "unchecked_references", "unmatched_business_domains", "rm_workload", "kyc_status_ticket_rates",
        "partner_scorecard", "fund_close_calendar", "dormant_investors", "entity_rm_partner_mismatch",
        "shared_mailbox_candidates", "close_status_consistency", "internal_ticket_audit", "partner_daily_tickets",
        "weekly_ticket_volume", "monthly_partner_summary", "ticket_load_by_weekday",
        "partner_resolution_provenance", "resolution_by_priority", "ticket_backlog_daily", "close_window_overlap",
        "first_ticket_after_signup", "signup_cohort_tickets", "requester_bursts", "ticket_spike_days",
        "top_tags_by_partner", "tag_pairs", "investor_rank_within_partner", "open_ticket_aging",
        "close_pressure_index", "label_variants_by_partner", "resolution_within_targets",
    ])
    + [("dim_requesters_changes", analysis.dim_requesters_changes, incremental_sql.DIM_REQUESTERS_CHANGES_SQL)]
    + [("ticket_reopen_rate", analysis.ticket_reopen_rate, incremental_sql.TICKET_REOPEN_RATE_SQL)]
    + _pairs(service, service_sql, [
        "first_response_times", "reply_queue_before_close", "close_readiness", "repeat_contacts_by_topic",
    ])
    + [("label_map_csv", marts.label_map_csv, marts_sql.LOAD_PARTNER_LABEL_MAP_SQL),
       ("mart_roundtrip", marts.mart_roundtrip, marts_sql.FCT_TICKETS_SQL)]
    + _pairs(incremental, incremental_sql, ["incremental_refresh_fct_tickets"])
    + _pairs(state, streaming_sql, ["streaming_ticket_state", "streaming_close_pressure"])
    + _pairs(monitor, streaming_sql, ["streaming_export_monitor"])
)
