"""Jobs on how support serves requesters, and the ticket mart for analysts without access to personal data."""

from __future__ import annotations

import os
import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS, Settings
from deskpulse.operators import contact_risk, enrich, forecast, pseudonyms, retention, rota, service, staging, weekly_load
from deskpulse.operators.lookback import partner_daily_counts
from deskpulse.plans.models import SupportModels
from deskpulse.sources import new_run_dir, publish_mart, read_mart


def first_response_times(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hours from a ticket's creation to the first staff reply, per partner and priority."""
    m = SupportModels(spark, source_dir, settings)
    return service.first_response_times(m.fct_tickets, m.sources.ticket_messages)


def reply_queue_before_close(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, as_of: date = date(2026, 2, 1)
) -> DataFrame:
    """The work list: open tickets waiting for a reply, those of partners with the nearest close first.

    Tickets are taken with all update batches merged in; ``as_of`` is the day the list is for.
    """
    m = SupportModels(spark, source_dir, settings)
    return service.reply_queue(m.fct_for(m.staged_tickets_of(m.merged_tickets)), m.sources.ticket_messages, m.staged_fund_closes, as_of)


def close_readiness(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Upcoming closes with their partner's investors not yet cleared by KYC and these investors' open tickets."""
    m = SupportModels(spark, source_dir, settings)
    return service.close_readiness(m.staged_fund_closes, m.staged_investors, m.staged_entities, m.fct_tickets)


def repeat_contacts_by_topic(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per topic, the share of investors' resolved tickets soon followed by another on the same topic."""
    return service.repeat_contacts_by_topic(SupportModels(spark, source_dir, settings).fct_tickets)


def close_forecast_backtest(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Errors of the pre-close load forecast and of a plain average on past closes, per partner and baseline length."""
    m = SupportModels(spark, source_dir, settings)
    return forecast.backtest(m.fct_ticket_volume_by_close, partner_daily_counts(m.fct_tickets), settings.window_days)


def weekly_load_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, first_week: date = date(2025, 12, 29)
) -> DataFrame:
    """Expected external tickets of the twelve weeks from ``first_week`` on, and of the twelve before it as a test."""
    m = SupportModels(spark, source_dir, settings)
    return weekly_load.weekly_load_forecast(m.fct_tickets, m.staged_fund_closes, first_week, window_days=settings.window_days)


def support_rota_load(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Requesters waiting for a reply in each hour of the week, over external tickets with all updates merged in."""
    m = SupportModels(spark, source_dir, settings)
    merged = m.staged_tickets_of(m.merged_tickets)
    external = merged.where(~F.col("is_internal")).select("ticket_id")
    return rota.rota_load(rota.waits(m.sources.ticket_messages.join(external, "ticket_id", "left_semi")))


def investor_contact_risk(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS,
    test_from: date = date(2025, 12, 2), coming_from: date = date(2026, 1, 1),
) -> DataFrame:
    """How likely each investor is to raise a ticket within 30 days, for a past period as a test and the coming one."""
    m = SupportModels(spark, source_dir, settings)
    test = contact_risk.contact_risk(m.fct_tickets, m.staged_investors, test_from, tested=True)
    return test.unionByName(contact_risk.contact_risk(m.fct_tickets, m.staged_investors, coming_from, tested=False))


def expire_personal_data(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS,
    keep_from: date = date(2024, 2, 1), output_dir: str | None = None,
) -> DataFrame:
    """Write the merged export and the ticket mart without the data of people whose tickets are all resolved and old.

    Returns the mart. Tables stored before, such as those that reports share, keep
    their rows until they are removed. See ``rebuild_after_expiry`` for building it anew from what is left.
    """
    output_dir = output_dir or new_run_dir(spark, "expired_personal_data")
    m = SupportModels(spark, source_dir, settings)
    merged = m.merged_tickets
    fct = m.fct_for(m.staged_tickets_of(merged))
    carried = {c: f"_raw_{c}" for c in merged.columns}
    staged = staging.stage_tickets_keeping(merged, carried, settings.internal_domains)
    external = enrich.exclude_internal(staged)
    mart = publish_mart(retention.expire_tickets(fct, keep_from, external), os.path.join(output_dir, "fct_tickets"))
    publish_mart(retention.expire_export(staged, carried, external, keep_from), os.path.join(output_dir, "merged_tickets"))
    return mart


def rebuild_after_expiry(spark: SparkSession, source_dir: str, output_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The ticket mart built from the export that ``expire_personal_data`` left.

    Expired tickets can't be matched to a person any more; they keep the partner
    and requester type that the mart has for them.
    """
    export = read_mart(spark, os.path.join(output_dir, "merged_tickets"))
    mart = read_mart(spark, os.path.join(output_dir, "fct_tickets"))
    m = SupportModels(spark, source_dir, settings)
    current = m.fct_for(m.staged_tickets_of(export.where(~F.col("is_expired")).drop("is_expired")))
    return current.withColumn("is_expired", F.lit(False)).unionByName(mart.where("is_expired"))


def publish_pseudonymised_tickets(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    secret: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ticket mart with people replaced by pseudonyms and free text left out, and return it read back.

    The same ``secret`` gives the same keys in every run. Without one, a random
    secret is used once and forgotten, so keys hold within this table only.
    """
    fct = SupportModels(spark, source_dir, settings).fct_tickets
    shared = pseudonyms.pseudonymised_tickets(fct, secret if secret is not None else secrets.token_hex(32))
    return publish_mart(shared, output_dir or new_run_dir(spark, "pseudonymised_tickets"))
