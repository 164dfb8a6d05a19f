"""Report jobs, each taking ``(spark, source_dir)`` and returning a lazy DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import DEFAULT_SETTINGS, Settings
from deskpulse.operators import reports
from deskpulse.plans.models import SupportModels


def top_investors(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Which investors raise the most tickets."""
    return reports.top_investors(SupportModels(spark, source_dir, settings).fct_tickets)


def investor_topics(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """What investors raise tickets about, by whole tag string."""
    return reports.investor_topics(SupportModels(spark, source_dir, settings).fct_tickets)


def resolution_by_partner(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean resolution hours per partner, slowest first."""
    return reports.resolution_by_partner(SupportModels(spark, source_dir, settings).fct_tickets)


def upcoming_closes(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Upcoming closes within the horizon, with their 30-day ticket pressure."""
    m = SupportModels(spark, source_dir, settings)
    return reports.upcoming_closes(m.fct_ticket_volume_by_close, settings.upcoming_horizon_days)


def ticket_tags(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per external ticket and tag."""
    return reports.ticket_tags(SupportModels(spark, source_dir, settings).fct_tickets)


def investor_support_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per investor: tickets, commonest tag, mean resolution time, last ticket."""
    return reports.investor_support_summary(SupportModels(spark, source_dir, settings).fct_tickets)


def requester_mix(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count and share of requester emails per class."""
    return reports.requester_mix(SupportModels(spark, source_dir, settings).dim_requesters)


def label_coverage(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every ticket label, its frequency and its lookup mapping."""
    m = SupportModels(spark, source_dir, settings)
    return reports.label_coverage(m.staged_tickets, m.label_map, settings.broadcast_row_limit)


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    max_age_days: int = 2,
) -> DataFrame:
    """Latest record time of tickets, update batches and investors against ``as_of``.

    ``as_of`` defaults to the fixed reporting date of ``settings``, else to the
    newest record of the three.
    """
    m = SupportModels(spark, source_dir, settings)
    sources = {
        "tickets": (m.staged_tickets, "created_at"),
        "ticket_updates": (m.sources.ticket_updates, "exported_at"),
        "investors": (m.staged_investors, "created_at"),
    }
    return reports.source_freshness(sources, as_of or settings.as_of, max_age_days)


def tag_counts_by_requester_type(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Distinct tickets per requester class and tag."""
    return reports.tag_counts_by_requester_type(SupportModels(spark, source_dir, settings).fct_tickets)
