"""Ticket enrichment: identity, partner attribution with provenance, calendar fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import INTERNAL_DOMAINS, PERSONAL_DOMAINS
from deskpulse.functions import day_of_week_sunday0, month_start, week_start
from deskpulse.operators.joins import bounded_broadcast
from deskpulse.operators.resolve import attach_identity

FCT_TICKET_COLUMNS = (
    "ticket_id",
    "requester_email",
    "subject",
    "status",
    "priority",
    "created_at",
    "resolved_at",
    "resolution_time_hours",
    "is_resolved",
    "tags",
    "partner_label_raw",
    "requester_type",
    "investor_id",
    "investor_name",
    "rm_id",
    "rm_name",
    "entity_id",
    "entity_type",
    "investor_kyc_status",
    "investor_rm_id",
    "partner_id",
    "partner_name",
    "partner_type",
    "partner_resolution_source",
    "ticket_month",
    "ticket_week",
    "ticket_day_of_week",
    "ticket_hour_of_day",
)


def exclude_internal(staged_tickets: DataFrame) -> DataFrame:
    """Keep external tickets only (``is_internal`` false)."""
    return staged_tickets.where(~F.col("is_internal"))


def fct_tickets(
    staged_tickets: DataFrame,
    identity: DataFrame,
    label_map: DataFrame,
    staged_partners: DataFrame,
    internal_domains: Iterable[str] = INTERNAL_DOMAINS,
    personal_domains: Iterable[str] = PERSONAL_DOMAINS,
    broadcast_row_limit: int | None = 100_000,
    hot_emails: list | None = None,
    salts: int = 1,
) -> DataFrame:
    """One row per external ticket (per requester identity of its email).

    ``identity`` is ``resolve.identity_by_email``: joining tickets to it gives
    exactly the rows of joining them to the requester dimension, without
    first aggregating every ticket by email. The partner comes from the email
    match when the requester has one (``email_match``); otherwise from an
    exact lookup of the normalised label (``label_fallback``), with the type
    taken from the partner table; otherwise it stays NULL (``unresolved``). A
    label never overrides an email-derived partner. A NULL email matches no
    requester. Tickets of ``hot_emails`` are spread over ``salts`` join tasks.
    """
    tickets = exclude_internal(staged_tickets)
    t = attach_identity(
        tickets, identity, internal_domains, personal_domains,
        hot_emails=hot_emails, salts=salts, salt_from=list(tickets.columns),
    ).withColumnRenamed(
        "partner_id", "_r_partner_id"
    ).withColumnRenamed("partner_name", "_r_partner_name").withColumnRenamed("partner_type", "_r_partner_type")
    labels = bounded_broadcast(
        label_map.select(
            F.col("partner_label_normalised").alias("_lm_label"),
            F.col("partner_id").alias("_lm_partner_id"),
            F.col("canonical_partner_name").alias("_lm_partner_name"),
        ),
        broadcast_row_limit,
    )
    partners = bounded_broadcast(
        staged_partners.select(
            F.col("partner_id").alias("_p_partner_id"), F.col("partner_type").alias("_p_partner_type")
        ),
        broadcast_row_limit,
    )
    # The label only counts where the email gave no partner.
    t = t.join(labels, (t.partner_label_raw == labels._lm_label) & t._r_partner_id.isNull(), "left")
    t = t.join(partners, t._lm_partner_id == partners._p_partner_id, "left")

    created = F.col("created_at")
    return t.select(
        "ticket_id",
        "requester_email",
        "subject",
        "status",
        "priority",
        "created_at",
        "resolved_at",
        "resolution_time_hours",
        "is_resolved",
        "tags",
        "partner_label_raw",
        "requester_type",
        "investor_id",
        "investor_name",
        "rm_id",
        "rm_name",
        "entity_id",
        "entity_type",
        F.col("kyc_status").alias("investor_kyc_status"),
        F.col("relationship_manager_id").alias("investor_rm_id"),
        F.coalesce("_r_partner_id", "_lm_partner_id").alias("partner_id"),
        F.coalesce("_r_partner_name", "_lm_partner_name").alias("partner_name"),
        F.coalesce("_r_partner_type", "_p_partner_type").alias("partner_type"),
        F.when(F.col("_r_partner_id").isNotNull(), F.lit("email_match"))
        .when(F.col("_lm_partner_id").isNotNull(), F.lit("label_fallback"))
        .otherwise(F.lit("unresolved"))
        .alias("partner_resolution_source"),
        month_start(created).cast("timestamp_ntz").alias("ticket_month"),
        week_start(created).cast("timestamp_ntz").alias("ticket_week"),
        day_of_week_sunday0(created).alias("ticket_day_of_week"),
        F.hour(created).cast("int").alias("ticket_hour_of_day"),
    )
