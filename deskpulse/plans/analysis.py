"""Analysis jobs, each taking ``(spark, source_dir)`` and returning a lazy DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS, TICKET_PRIORITIES, TICKET_STATUSES, Settings
from deskpulse.operators import activity, changes, deliveries, exports, forecast, history, platform, quality, reports, sketches, staging, topics
from deskpulse.operators.lookback import partner_daily_counts
from deskpulse.plans.models import SupportModels
from deskpulse.sources import new_run_dir, publish_mart, write_mart


def _m(spark: SparkSession, source_dir: str, settings: Settings) -> SupportModels:
    return SupportModels(spark, source_dir, settings)


# export rows ---------------------------------------------------------------
def dedupe_ticket_export(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct raw ticket rows with how many times each was exported."""
    return exports.dedupe_ticket_export(_m(spark, source_dir, settings).sources.tickets)


def duplicate_ticket_versions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ticket ids exported more than once: rows and distinct versions."""
    return exports.duplicate_ticket_versions(_m(spark, source_dir, settings).sources.tickets)


def upsert_ticket_updates(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The ticket export with every later batch merged in, latest version per ticket."""
    m = _m(spark, source_dir, settings)
    return exports.upsert_ticket_updates(m.sources.tickets, m.sources.ticket_updates)


def publish_merged_tickets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the merged ticket table to ``output_dir`` (default: a new run folder) and return it read back.

    The merge keeps the newest exported version per ticket, so it does not
    depend on batch order, and the table is replaced in full: running the job
    again after a stop, or twice, leaves the same table.
    """
    return publish_mart(upsert_ticket_updates(spark, source_dir, settings), output_dir or new_run_dir(spark, "merged_tickets"))


def ticket_version_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, output_dir: str | None = None
) -> DataFrame:
    """Write every version of every ticket with the time it was valid, and return the table read back."""
    m = _m(spark, source_dir, settings)
    versions = history.ticket_version_history(m.sources.tickets, m.sources.ticket_updates)
    return publish_mart(versions, output_dir or new_run_dir(spark, "ticket_versions"))


def _flagged_tickets(spark: SparkSession, source_dir: str, settings: Settings) -> DataFrame:
    staged = _m(spark, source_dir, settings).staged_tickets
    return quality.quarantine_reasons(staged, TICKET_STATUSES, TICKET_PRIORITIES)


def quarantine_bad_tickets(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, output_dir: str | None = None
) -> DataFrame:
    """Staged tickets failing a declared ticket rule, with the rules they fail, in rule order.

    They and the passing tickets are stored apart (see ``split_quarantine``).
    """
    _, quarantined = split_quarantine(spark, source_dir, output_dir or new_run_dir(spark, "quarantine"), settings)
    return quarantined.select("ticket_id", "requester_email", "status", "priority", "reasons")


def split_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Write passing and quarantined staged tickets to ``output_dir``/passed and /quarantined.

    Both come from one written table of flagged rows, so together they hold
    every staged row exactly once, whatever else changes between reads.
    """
    flagged_path = os.path.join(output_dir, "flagged")
    _flagged_tickets(spark, source_dir, settings).write.mode("overwrite").parquet(flagged_path)
    flagged = spark.read.parquet(flagged_path)
    passed = write_mart(flagged.where(F.size("reasons") == 0).drop("reasons"), os.path.join(output_dir, "passed"))
    quarantined = write_mart(flagged.where(F.size("reasons") > 0), os.path.join(output_dir, "quarantined"))
    return passed, quarantined


def ticket_date_anomalies(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly counts of ticket date problems."""
    m = _m(spark, source_dir, settings)
    staged = staging.stage_tickets_keeping(m.sources.tickets, {"created_at": "raw_created_at"},
                                           settings.internal_domains)
    return platform.ticket_date_anomalies(staged)


# platform and lookup -------------------------------------------------------
def email_collisions(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Platform emails shared by two or more person records."""
    m = _m(spark, source_dir, settings)
    return platform.email_collisions(m.staged_investors, m.staged_relationship_managers)


def label_email_conflicts(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Labels whose lookup partner disagrees with the partner found by email."""
    m = _m(spark, source_dir, settings)
    return platform.label_email_conflicts(m.fct_tickets, m.label_map, settings.broadcast_row_limit)


def label_partner_votes(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """For labels missing from the lookup, the partners their tickets resolve to by email."""
    m = _m(spark, source_dir, settings)
    return platform.label_partner_votes(m.fct_tickets, m.label_map, settings.broadcast_row_limit)


def unchecked_references(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Dangling adviser ids on investors and partner ids in the lookup."""
    m = _m(spark, source_dir, settings)
    return platform.unchecked_references(
        m.staged_investors, m.staged_relationship_managers, m.label_map, m.staged_partners
    )


def unmatched_business_domains(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unknown business requesters grouped by email domain."""
    m = _m(spark, source_dir, settings)
    return platform.unmatched_business_domains(m.dim_requesters, m.staged_tickets)


def rm_workload(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per adviser: tickets raised, tickets of assigned investors, investors assigned."""
    m = _m(spark, source_dir, settings)
    return platform.rm_workload(m.staged_relationship_managers, m.fct_tickets, m.staged_investors)


def kyc_status_ticket_rates(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Ticket rates of investors by entity type and KYC status."""
    m = _m(spark, source_dir, settings)
    return platform.kyc_status_ticket_rates(m.staged_investors, m.staged_entities, m.fct_tickets)


def partner_scorecard(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One summary row per partner."""
    m = _m(spark, source_dir, settings)
    return platform.partner_scorecard(
        m.staged_partners, m.staged_entities, m.staged_investors, m.staged_relationship_managers,
        m.staged_fund_closes, m.fct_tickets,
    )


def fund_close_calendar(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly calendar of counted closes per partner."""
    return platform.fund_close_calendar(_m(spark, source_dir, settings).staged_fund_closes)


def dormant_investors(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Investors who never raised an external ticket."""
    m = _m(spark, source_dir, settings)
    return platform.dormant_investors(m.staged_investors, m.staged_entities, m.fct_tickets)


def entity_rm_partner_mismatch(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Investors whose adviser works for another partner than their entity."""
    m = _m(spark, source_dir, settings)
    return platform.entity_rm_partner_mismatch(m.staged_investors, m.staged_entities, m.staged_relationship_managers)


def shared_mailbox_candidates(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Requester emails used under three or more names."""
    return platform.shared_mailbox_candidates(_m(spark, source_dir, settings).staged_tickets)


def close_status_consistency(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Closes whose status is missing or disagrees with the date at the reporting date."""
    m = _m(spark, source_dir, settings)
    return platform.close_status_consistency(m.staged_fund_closes, m.as_of)


def internal_ticket_audit(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Internal tickets per staff domain and month."""
    return platform.internal_ticket_audit(_m(spark, source_dir, settings).staged_tickets)


# activity --------------------------------------------------------------------
def partner_daily_tickets(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily external ticket counts per attributed partner."""
    return partner_daily_counts(_m(spark, source_dir, settings).fct_tickets)


def weekly_ticket_volume(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Weekly external ticket counts per requester class."""
    return activity.weekly_ticket_volume(_m(spark, source_dir, settings).fct_tickets)


def monthly_partner_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Monthly load and resolution time per attributed partner."""
    m = _m(spark, source_dir, settings)
    return activity.monthly_partner_summary(m.fct_tickets, m.staged_partners)


def ticket_load_by_weekday(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """External ticket counts by day of week and priority."""
    return activity.ticket_load_by_weekday(_m(spark, source_dir, settings).fct_tickets)


def partner_resolution_provenance(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Monthly counts of how tickets got their partner."""
    return activity.partner_resolution_provenance(_m(spark, source_dir, settings).fct_tickets)


def resolution_by_priority(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Resolution time by priority for resolved external tickets."""
    return activity.resolution_by_priority(_m(spark, source_dir, settings).fct_tickets)


def ticket_backlog_daily(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Open external tickets at the end of every day."""
    return activity.ticket_backlog_daily(_m(spark, source_dir, settings).fct_tickets)


def close_window_overlap(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tickets counted in the windows of several closes of their partner."""
    m = _m(spark, source_dir, settings)
    return activity.close_window_overlap(m.fct_tickets, m.staged_fund_closes, settings.window_days)


def first_ticket_after_signup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Days from account creation to each investor's first external ticket."""
    m = _m(spark, source_dir, settings)
    return activity.first_ticket_after_signup(m.fct_tickets, m.staged_investors)


def signup_cohort_tickets(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Ticket activity of sign-up cohorts by months since sign-up."""
    m = _m(spark, source_dir, settings)
    return activity.signup_cohort_tickets(m.fct_tickets, m.staged_investors)


def requester_bursts(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each requester's tickets grouped into bursts split by more than three quiet days."""
    return activity.requester_bursts(_m(spark, source_dir, settings).fct_tickets)


def ticket_spike_days(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Partner days far above their trailing four-week level."""
    return activity.ticket_spike_days(partner_daily_counts(_m(spark, source_dir, settings).fct_tickets))


def top_tags_by_partner(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The three most frequent topics per attributed partner."""
    fct = _m(spark, source_dir, settings).fct_tickets
    return activity.top_tags_by_partner(fct, reports.ticket_tags(fct))


def tag_pairs(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How often two topics are raised on the same ticket."""
    return activity.tag_pairs(reports.ticket_tags(_m(spark, source_dir, settings).fct_tickets))


def investor_rank_within_partner(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Investors ranked by ticket count within their partner."""
    return activity.investor_rank_within_partner(_m(spark, source_dir, settings).fct_tickets)


def open_ticket_aging(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Unresolved external tickets per partner and priority with their age."""
    m = _m(spark, source_dir, settings)
    return activity.open_ticket_aging(m.fct_tickets, m.as_of)


def close_pressure_index(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How unusual each close's pre-close load is against its partner's normal load."""
    m = _m(spark, source_dir, settings)
    return activity.close_pressure_index(m.fct_ticket_volume_by_close, m.fct_tickets)


# approximate ---------------------------------------------------------------
def resolution_percentiles_approx(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per partner."""
    return sketches.resolution_percentiles(_m(spark, source_dir, settings).fct_tickets)


def distinct_requesters_approx(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate distinct requester emails per month."""
    return sketches.distinct_requesters_per_month(_m(spark, source_dir, settings).fct_tickets)


def heavy_requesters_approx(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Requester emails raising at least one percent of external tickets."""
    return sketches.heavy_requesters(_m(spark, source_dir, settings).fct_tickets)


def propose_label_map_rows(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """A partner for each typed label, judged by the tickets whose partner is known by email."""
    m = _m(spark, source_dir, settings)
    return platform.propose_label_map_rows(m.fct_tickets, m.label_map, m.staged_partners, settings.broadcast_row_limit)


# deliveries ----------------------------------------------------------------------
def audit_export_batches(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, output_dir: str | None = None
) -> DataFrame:
    """Compare each export file with the help desk's list, and write the missing versions to request them again."""
    s = _m(spark, source_dir, settings).sources
    missing = publish_mart(deliveries.missing_versions(s.export_manifest, s.ticket_updates), output_dir or new_run_dir(spark, "missing_ticket_versions"))
    return deliveries.audit_batches(s.export_manifest, s.ticket_updates, missing)


def profile_sources(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Gaps, spelling variants, numbers kept as text and dominant values of every column of the six exports."""
    s = _m(spark, source_dir, settings).sources
    names = ("tickets", "partners", "relationship_managers", "entities", "investors", "fund_closes")
    return deliveries.profile_columns({name: getattr(s, name) for name in names})


# changes, forecasts and suggestions -------------------------------------------
def dim_requesters_changes(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Requester emails added, removed or reclassified once the update batches are merged in."""
    m = _m(spark, source_dir, settings)
    after = m.requesters_for(m.staged_tickets_of(m.merged_tickets))
    return changes.dimension_changes(
        m.dim_requesters, after, "requester_email", ("requester_type", "requester_name")
    )


def ticket_volume_forecast(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Forecast 30-day pre-close load of upcoming closes from past closes' uplift."""
    m = _m(spark, source_dir, settings)
    return forecast.ticket_volume_forecast(
        m.fct_ticket_volume_by_close, partner_daily_counts(m.fct_tickets), m.as_of, settings.window_days
    )


def ticket_topic_classifier(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Suggested topic for every external ticket, learned from tagged tickets' subjects.

    Tickets whose id ends in 0 are held out of training, so the suggestions
    on them measure the accuracy on unseen tickets.
    """
    fct = _m(spark, source_dir, settings).fct_tickets
    return topics.suggest_topics(fct, reports.ticket_tags(fct), held_out=F.col("ticket_id") % 10 == 0)


def label_variants_by_partner(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per partner, how many ways its labels are typed on tickets and how many rows carry them."""
    m = _m(spark, source_dir, settings)
    return platform.label_variants_by_partner(m.sources.tickets, m.label_map, settings.broadcast_row_limit)


def resolution_within_targets(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of resolved tickets closed within two and seven days, per partner and priority."""
    return activity.resolution_within_targets(_m(spark, source_dir, settings).fct_tickets)


def ticket_reopen_rate(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of external tickets per partner that went back to open after being resolved."""
    m = _m(spark, source_dir, settings)
    versions = m.staged_tickets.withColumn("exported_at", F.lit(None).cast("timestamp_ntz")).unionByName(
        m.staged_ticket_updates
    )
    return activity.ticket_reopen_rate(versions, m.fct_for(m.staged_tickets_of(m.merged_tickets)))
