"""The nightly job: stage the exports, build and publish the marts, run every check.

Marts are written in full and read back before the next one is built, so
each mart starts from stored rows rather than recomputing its inputs, and a
lost executor costs at most the mart being written. ``fct_tickets`` is
partitioned by ``ticket_month`` so an incremental load can replace single
months. The check report is written next to the marts; failures are reported,
never raised.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import (
    CLOSE_STATUSES,
    DEFAULT_SETTINGS,
    ENTITY_TYPES,
    EXTERNAL_REQUESTER_TYPES,
    KYC_STATUSES,
    PARTNER_TYPES,
    REQUESTER_TYPES,
    RESOLUTION_SOURCES,
    TICKET_PRIORITIES,
    TICKET_STATUSES,
    Settings,
)
from deskpulse.operators import reports
from deskpulse.operators.exports import upsert_ticket_updates
from deskpulse.operators.quality import Check, rejected_serials, run_checks, violations_of_type
from deskpulse.plans.models import SupportModels
from deskpulse.sources import live_path, new_run_dir, publish_mart, publish_view

FCT_PARTITIONS = ("ticket_month",)

# The declared suite: 12 unique, 20 not-null, 9 accepted-value and 4 relationship checks.
DECLARED_CHECKS: tuple[Check, ...] = (
    Check("unique", "staged_tickets", "ticket_id"),
    Check("unique", "staged_partners", "partner_id"),
    Check("unique", "staged_relationship_managers", "rm_id"),
    Check("unique", "staged_relationship_managers", "email"),
    Check("unique", "staged_investors", "investor_id"),
    Check("unique", "staged_investors", "email"),
    Check("unique", "staged_entities", "entity_id"),
    Check("unique", "staged_fund_closes", "close_id"),
    Check("unique", "dim_requesters", "requester_email"),
    Check("unique", "fct_tickets", "ticket_id"),
    Check("unique", "fct_ticket_volume_by_close", "close_id"),
    Check("unique", "partner_label_map", "partner_label_normalised"),
    Check("not_null", "staged_tickets", "ticket_id"),
    Check("not_null", "staged_tickets", "requester_email"),
    Check("not_null", "staged_partners", "partner_id"),
    Check("not_null", "staged_relationship_managers", "rm_id"),
    Check("not_null", "staged_relationship_managers", "email"),
    Check("not_null", "staged_relationship_managers", "partner_id"),
    Check("not_null", "staged_investors", "investor_id"),
    Check("not_null", "staged_investors", "email"),
    Check("not_null", "staged_investors", "entity_id"),
    Check("not_null", "staged_entities", "entity_id"),
    Check("not_null", "staged_entities", "partner_id"),
    Check("not_null", "staged_fund_closes", "close_id"),
    Check("not_null", "staged_fund_closes", "partner_id"),
    Check("not_null", "dim_requesters", "requester_email"),
    Check("not_null", "dim_requesters", "requester_type"),
    Check("not_null", "fct_tickets", "ticket_id"),
    Check("not_null", "fct_ticket_volume_by_close", "close_id"),
    Check("not_null", "partner_label_map", "partner_label_normalised"),
    Check("not_null", "partner_label_map", "partner_id"),
    Check("not_null", "partner_label_map", "canonical_partner_name"),
    Check("accepted_values", "staged_tickets", "status", TICKET_STATUSES),
    Check("accepted_values", "staged_tickets", "priority", TICKET_PRIORITIES),
    Check("accepted_values", "staged_partners", "partner_type", PARTNER_TYPES),
    Check("accepted_values", "staged_entities", "entity_type", ENTITY_TYPES),
    Check("accepted_values", "staged_entities", "kyc_status", KYC_STATUSES),
    Check("accepted_values", "staged_fund_closes", "close_status", CLOSE_STATUSES),
    Check("accepted_values", "dim_requesters", "requester_type", REQUESTER_TYPES),
    Check("accepted_values", "fct_tickets", "requester_type", EXTERNAL_REQUESTER_TYPES),
    Check("accepted_values", "fct_tickets", "partner_resolution_source", RESOLUTION_SOURCES),
    Check("relationships", "staged_relationship_managers", "partner_id", parent="staged_partners",
          parent_column="partner_id"),
    Check("relationships", "staged_investors", "entity_id", parent="staged_entities", parent_column="entity_id"),
    Check("relationships", "staged_entities", "partner_id", parent="staged_partners", parent_column="partner_id"),
    Check("relationships", "staged_fund_closes", "partner_id", parent="staged_partners",
          parent_column="partner_id"),
)


@dataclass
class PublishedMarts:
    """Where one build wrote its marts, with the relations read back."""

    output_dir: str
    relations: dict[str, DataFrame]


def staged_relations(models: SupportModels) -> dict[str, DataFrame]:
    """The staged views and the lookup, published under their relation names."""
    views = {
        "staged_tickets": models.staged_tickets,
        "staged_partners": models.staged_partners,
        "staged_relationship_managers": models.staged_relationship_managers,
        "staged_investors": models.staged_investors,
        "staged_entities": models.staged_entities,
        "staged_fund_closes": models.staged_fund_closes,
        "partner_label_map": models.label_map,
    }
    for name, df in views.items():
        publish_view(df, name)
    return views


def publish_marts(models: SupportModels, output_dir: str) -> PublishedMarts:
    """Build the three marts in dependency order, writing each before the next."""
    relations = staged_relations(models)
    dim = publish_mart(models.requesters_for(models.staged_tickets), os.path.join(output_dir, "dim_requesters"))
    fct = publish_mart(models.fct_for(models.staged_tickets), os.path.join(output_dir, "fct_tickets"), FCT_PARTITIONS)
    volume = publish_mart(models.volume_for(fct), os.path.join(output_dir, "fct_ticket_volume_by_close"))
    relations.update({"dim_requesters": dim, "fct_tickets": fct, "fct_ticket_volume_by_close": volume})
    return PublishedMarts(output_dir, relations)


def build_and_check(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> tuple[PublishedMarts, DataFrame]:
    """Publish the marts, then the check report and the counts of unreadable dates next to them."""
    output_dir = output_dir or new_run_dir(spark, "support_marts")
    models = SupportModels(spark, source_dir, settings)
    marts = publish_marts(models, output_dir)
    report = publish_mart(run_checks(DECLARED_CHECKS, marts.relations), os.path.join(output_dir, "check_report"))
    publish_mart(_rejected_serials(models), os.path.join(output_dir, "rejected_serials"))
    return marts, report


def _rejected_serials(models: SupportModels) -> DataFrame:
    return rejected_serials({name: getattr(models.sources, name) for name in ("tickets", "investors", "fund_closes")})


def rejected_serial_dates(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How many filled serial dates of the exports are no dates, per column, so that staging leaves them NULL."""
    return _rejected_serials(SupportModels(spark, source_dir, settings))


def build_support_marts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the whole nightly job; returns one row per published relation.

    Columns: relation, rows, checks (declared on it), failed_checks. The
    staged views and the lookup are listed beside the three stored marts.
    """
    marts, report = build_and_check(spark, source_dir, output_dir, settings)
    per_relation = report.groupBy("relation").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(~F.col("passed")).alias("failed_checks")
    )
    counts = None
    for name, df in marts.relations.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("relation"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(per_relation, "relation", "left").select(
        "relation", "rows", F.coalesce("checks", F.lit(0)).alias("checks"),
        F.coalesce("failed_checks", F.lit(0)).alias("failed_checks"),
    )


def daily_support_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    as_of: date = date(2026, 2, 1),
) -> DataFrame:
    """Merge the update batches, store and check the marts, and store the four analyst reports over them.

    Nine tables go below ``output_dir``, each in a folder of its name; one row
    comes back for each with its row count. Every table is replaced in full and
    built from tables that are already stored, and the merge takes the newest
    version of each ticket. So a run that stopped is simply started again, and
    the order of the batches doesn't matter.
    """
    output_dir = output_dir or new_run_dir(spark, "daily_support_run")
    stored: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        stored[name] = publish_mart(df, os.path.join(output_dir, name))
        return stored[name]

    exports = SupportModels(spark, source_dir).sources
    store("merged_tickets", upsert_ticket_updates(exports.tickets, exports.ticket_updates))
    # Everything below is stored by this job itself, from the tables it has stored before.
    models = SupportModels(
        spark, source_dir, replace(settings, as_of=as_of, marts_dir=None, store_marts=False), {"tickets": live_path(spark, os.path.join(output_dir, "merged_tickets"))}
    )
    store("dim_requesters", models.dim_requesters)
    fct = store("fct_tickets", models.fct_tickets)
    volume = store("fct_ticket_volume_by_close", models.volume_for(fct))
    store("check_suite", run_checks(DECLARED_CHECKS, staged_relations(models) | stored))
    store("top_investors", reports.top_investors(fct))
    store("investor_topics", reports.investor_topics(fct))
    store("resolution_by_partner", reports.resolution_by_partner(fct))
    store("upcoming_closes", reports.upcoming_closes(volume, settings.upcoming_horizon_days))
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def check_suite(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """All 45 declared checks, one summary row each, computed over freshly published marts."""
    _, report = build_and_check(spark, source_dir, settings=settings)
    return report


def _detail(spark: SparkSession, source_dir: str, settings: Settings, check_type: str) -> DataFrame:
    """Violations in the staged relations and the stored marts."""
    models = SupportModels(spark, source_dir, settings)
    marts = {name: getattr(models, name) for name in ("dim_requesters", "fct_tickets", "fct_ticket_volume_by_close")}
    return violations_of_type(DECLARED_CHECKS, staged_relations(models) | marts, check_type)


def check_unique(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Repeated non-NULL values in the twelve declared unique columns."""
    return _detail(spark, source_dir, settings, "unique")


def check_not_null(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """NULL row counts in the twenty declared required columns (only those with NULLs)."""
    return _detail(spark, source_dir, settings, "not_null")


def check_accepted_values(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Values outside the allowed lists in the nine enumerated columns."""
    return _detail(spark, source_dir, settings, "accepted_values")


def check_relationships(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Foreign keys with no parent in the four declared relationships."""
    models = SupportModels(spark, source_dir, settings)
    return violations_of_type(DECLARED_CHECKS, staged_relations(models), "relationships")


def main(argv: list[str] | None = None) -> None:
    """Run the nightly job: ``python -m deskpulse.plans.nightly SOURCE_DIR OUTPUT_DIR``."""
    import argparse

    parser = argparse.ArgumentParser(description="Stage the exports, publish the marts and run every check.")
    parser.add_argument("source_dir", help="folder holding <name>.parquet for each export")
    parser.add_argument("output_dir", help="folder the marts and the check report are written to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("deskpulse-nightly").getOrCreate()
    build_support_marts(spark, args.source_dir, args.output_dir).show(truncate=False)


if __name__ == "__main__":
    main()
