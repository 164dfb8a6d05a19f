"""Staging: one cleaned relation per raw export, same grain, no joins.

Each function is a single ``select`` so every derived column reads the raw
columns directly (a chain of ``withColumn`` calls would decode dates twice)
and Catalyst sees one projection it can prune and push through.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import INTERNAL_DOMAINS, RESOLVED_STATUSES
from deskpulse.functions import (
    blank_serial_to_timestamp,
    normalise,
    normalised_or_null,
    on_domains,
    serial_to_date,
    serial_to_timestamp,
    trim_spaces,
    whole_hours_between,
)

TICKET_COLUMNS = (
    "ticket_id",
    "requester_email",
    "requester_name",
    "subject",
    "status",
    "priority",
    "created_at",
    "resolved_at",
    "tags",
    "partner_label_raw",
    "resolution_time_hours",
    "is_resolved",
    "is_internal",
)


def _ticket_columns(raw: DataFrame, internal_domains: Iterable[str]) -> list:
    email = normalise("requester_email")
    status = normalise("status")
    created = serial_to_timestamp("created_at")
    resolved = blank_serial_to_timestamp("resolved_at")
    return [
        F.col("ticket_id").cast("long").alias("ticket_id"),
        email.alias("requester_email"),
        trim_spaces("requester_name").alias("requester_name"),
        trim_spaces("subject").alias("subject"),
        status.alias("status"),
        normalise("priority").alias("priority"),
        created.alias("created_at"),
        resolved.alias("resolved_at"),
        trim_spaces("tags").alias("tags"),
        normalised_or_null("partner_label").alias("partner_label_raw"),
        whole_hours_between(created, resolved).alias("resolution_time_hours"),
        F.coalesce(status.isin(*RESOLVED_STATUSES), F.lit(False)).alias("is_resolved"),
        on_domains(email, internal_domains).alias("is_internal"),
    ]


def stage_tickets(raw: DataFrame, internal_domains: Iterable[str] = INTERNAL_DOMAINS) -> DataFrame:
    """Clean the ticket export; one row per raw row, repeats kept.

    Emails, status and priority are lower-cased after trimming; serial dates
    become midnight timestamps; a blank resolution date or label becomes NULL;
    resolution hours are 24 times the day difference (negative allowed);
    ``is_resolved`` reads the status only and ``is_internal`` the email only.
    """
    return raw.select(_ticket_columns(raw, tuple(internal_domains)))


def stage_tickets_keeping(
    raw: DataFrame, keep: dict[str, str], internal_domains: Iterable[str] = INTERNAL_DOMAINS
) -> DataFrame:
    """Staged tickets plus raw columns carried along, renamed by ``keep`` (raw -> new name)."""
    extra = [F.col(src).alias(dst) for src, dst in keep.items()]
    return raw.select(*_ticket_columns(raw, tuple(internal_domains)), *extra)


def stage_ticket_updates(raw: DataFrame, internal_domains: Iterable[str] = INTERNAL_DOMAINS) -> DataFrame:
    """Clean later export batches exactly like the main export, keeping ``exported_at``."""
    return raw.select(*_ticket_columns(raw, tuple(internal_domains)), F.col("exported_at"))


def stage_partners(raw: DataFrame) -> DataFrame:
    """Trimmed partner name, its lower-case copy and a normalised type; ids untouched."""
    return raw.select(
        "partner_id",
        trim_spaces("partner_name").alias("partner_name"),
        normalise("partner_name").alias("partner_name_normalised"),
        normalise("partner_type").alias("partner_type"),
    )


def stage_relationship_managers(raw: DataFrame) -> DataFrame:
    """Trimmed adviser name and a normalised email used as a join key."""
    return raw.select(
        "rm_id",
        "partner_id",
        trim_spaces("name").alias("rm_name"),
        normalise("email").alias("email"),
    )


def stage_investors(raw: DataFrame) -> DataFrame:
    """Normalised email, trimmed name and country, sign-up serial decoded."""
    return raw.select(
        "investor_id",
        "user_id",
        normalise("email").alias("email"),
        trim_spaces("full_name").alias("full_name"),
        "entity_id",
        trim_spaces("country").alias("country"),
        serial_to_timestamp("created_at").alias("created_at"),
        "relationship_manager_id",
    )


def stage_entities(raw: DataFrame) -> DataFrame:
    """Trimmed entity name, normalised entity type and KYC status."""
    return raw.select(
        "entity_id",
        trim_spaces("entity_name").alias("entity_name"),
        "partner_id",
        normalise("entity_type").alias("entity_type"),
        normalise("kyc_status").alias("kyc_status"),
    )


def stage_fund_closes(raw: DataFrame) -> DataFrame:
    """Trimmed fund name, integer close number, decoded date, normalised status, whole pounds."""
    return raw.select(
        "close_id",
        "fund_id",
        trim_spaces("fund_name").alias("fund_name"),
        "partner_id",
        F.col("close_number").cast("int").alias("close_number"),
        serial_to_date("scheduled_close_date").alias("scheduled_close_date"),
        normalise("close_status").alias("close_status"),
        F.round(F.col("total_committed_aum").cast("double"), 0).cast("long").alias("total_committed_aum_gbp"),
    )

