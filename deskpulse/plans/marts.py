"""Jobs for the staging views and marts, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw exports as ``<name>.parquet``. Staging jobs return
lazy DataFrames. The three mart jobs store their table, replacing it in full,
below ``output_dir`` (by default a new folder under the shared work folder)
and return it read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import DEFAULT_SETTINGS, Settings
from deskpulse.operators import quality
from deskpulse.plans.models import SupportModels
from deskpulse.sources import new_run_dir, publish_mart, publish_view, read_label_map_csv


def _stored(mart: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    return publish_mart(mart, os.path.join(output_dir or new_run_dir(mart.sparkSession, "marts"), name))


def stage_tickets(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned ticket export, published as the ``staged_tickets`` view."""
    return publish_view(SupportModels(spark, source_dir, settings).staged_tickets, "staged_tickets")


def stage_ticket_updates(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned later export batches, published as the ``staged_ticket_updates`` view."""
    m = SupportModels(spark, source_dir, settings)
    return publish_view(m.staged_ticket_updates, "staged_ticket_updates")


def stage_partners(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned partner table, published as the ``staged_partners`` view."""
    return publish_view(SupportModels(spark, source_dir, settings).staged_partners, "staged_partners")


def stage_relationship_managers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cleaned relationship-manager table, published as ``staged_relationship_managers``."""
    m = SupportModels(spark, source_dir, settings)
    return publish_view(m.staged_relationship_managers, "staged_relationship_managers")


def stage_investors(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned investor table, published as the ``staged_investors`` view."""
    return publish_view(SupportModels(spark, source_dir, settings).staged_investors, "staged_investors")


def stage_entities(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned entity table, published as the ``staged_entities`` view."""
    return publish_view(SupportModels(spark, source_dir, settings).staged_entities, "staged_entities")


def stage_fund_closes(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned fund-close table, published as the ``staged_fund_closes`` view."""
    return publish_view(SupportModels(spark, source_dir, settings).staged_fund_closes, "staged_fund_closes")


def load_partner_label_map(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The label lookup, after checking its key is unique and its columns are filled.

    Problems are reported (raised) before the lookup is used; rows are never
    deduplicated silently.
    """
    lookup = SupportModels(spark, source_dir, settings).label_map
    quality.require_valid_lookup(lookup)
    return lookup


def latest_requester_name(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per requester email, the name on its most recent ticket."""
    from deskpulse.operators.resolve import latest_requester_name as latest

    return latest(SupportModels(spark, source_dir, settings).staged_tickets)


def dim_requesters(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, output_dir: str | None = None
) -> DataFrame:
    """One row per requester email with its class, identity and partner."""
    m = SupportModels(spark, source_dir, settings)
    return _stored(m.requesters_for(m.staged_tickets), "dim_requesters", output_dir)


def fct_tickets(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, output_dir: str | None = None
) -> DataFrame:
    """One row per external ticket with identity, attributed partner and calendar fields."""
    m = SupportModels(spark, source_dir, settings)
    return _stored(m.fct_for(m.staged_tickets), "fct_tickets", output_dir)


def fct_ticket_volume_by_close(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, output_dir: str | None = None
) -> DataFrame:
    """One row per counted fund close with its 30-day look-back ticket counts."""
    m = SupportModels(spark, source_dir, settings)
    return _stored(m.volume_for(m.fct_tickets), "fct_ticket_volume_by_close", output_dir)


def label_map_csv(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The label lookup as a hand-kept CSV file with a header, loaded with its explicit schema.

    The CSV is first written from the stored lookup (as a person editing it
    would keep it), then read back and validated like the Parquet lookup.
    """
    lookup = SupportModels(spark, source_dir, settings).label_map
    path = new_run_dir(spark, "label_map_csv")
    lookup.coalesce(1).write.option("header", True).csv(path)
    loaded = read_label_map_csv(spark, path)
    quality.require_valid_lookup(loaded)
    return loaded


def mart_roundtrip(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The ticket mart written in full, partitioned by month, and scanned back from storage."""
    m = SupportModels(spark, source_dir, settings)
    return publish_mart(m.fct_tickets, new_run_dir(spark, "mart_roundtrip"), ("ticket_month",))
