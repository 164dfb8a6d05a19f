"""The model graph: staging views, the requester dimension and the two fact marts.

``SupportModels`` builds each relation lazily from the raw exports, once per
instance, so reports composed from it share one logical plan per relation.
The marts are stored when they are first needed: a later report over the same
exports and settings reads them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS, Settings
from deskpulse.operators import enrich, exports, lookback, resolve, staging
from deskpulse.operators.joins import broadcast_if_small, hot_keys
from deskpulse.sources import Sources, has_work_dir, is_published, publish_mart, read_mart, shared_work_dir

# Exports that the requester dimension is built from.
PLATFORM_TABLES = ("tickets", "investors", "entities", "relationship_managers", "partners")
# To be raised when a mart's contents change, so that marts stored before are not read.
MARTS_FORMAT = 1


class SupportModels:
    """Staged relations and marts over one directory of exports."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        paths: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.sources = Sources(spark, source_dir, paths)

    # staging -------------------------------------------------------------
    def staged_tickets_of(self, raw_tickets: DataFrame) -> DataFrame:
        """Stage any DataFrame of raw ticket rows with these settings."""
        return staging.stage_tickets(raw_tickets, self.settings.internal_domains)

    @cached_property
    def staged_tickets(self) -> DataFrame:
        return self.staged_tickets_of(self.sources.tickets)

    @cached_property
    def staged_ticket_updates(self) -> DataFrame:
        return staging.stage_ticket_updates(self.sources.ticket_updates, self.settings.internal_domains)

    @cached_property
    def staged_partners(self) -> DataFrame:
        return staging.stage_partners(self.sources.partners)

    @cached_property
    def staged_relationship_managers(self) -> DataFrame:
        return staging.stage_relationship_managers(self.sources.relationship_managers)

    @cached_property
    def staged_investors(self) -> DataFrame:
        return staging.stage_investors(self.sources.investors)

    @cached_property
    def staged_entities(self) -> DataFrame:
        return staging.stage_entities(self.sources.entities)

    @cached_property
    def staged_fund_closes(self) -> DataFrame:
        return staging.stage_fund_closes(self.sources.fund_closes)

    @cached_property
    def label_map(self) -> DataFrame:
        return self.sources.partner_label_map

    @cached_property
    def _lookups(self) -> dict[str, DataFrame]:
        """Partners and the label lookup, broadcast-hinted after one size check."""
        return broadcast_if_small(
            {"partners": self.staged_partners, "label_map": self.label_map}, self.settings.broadcast_row_limit
        )

    # marts ---------------------------------------------------------------
    @cached_property
    def identity(self) -> DataFrame:
        """Platform identities keyed by email (investors first, then advisers)."""
        return resolve.identity_by_email(
            self.staged_investors,
            self.staged_entities,
            self.staged_relationship_managers,
            self._lookups["partners"],
            broadcast_row_limit=None,
        )

    def requesters_for(self, staged_tickets: DataFrame) -> DataFrame:
        s = self.settings
        return resolve.dim_requesters(staged_tickets, self.identity, s.internal_domains, s.personal_domains)

    def fct_for(self, staged_tickets: DataFrame) -> DataFrame:
        s = self.settings
        hot = []
        if s.hot_key_salts > 1:
            hot = hot_keys(enrich.exclude_internal(staged_tickets), "requester_email", s.hot_key_share)
        return enrich.fct_tickets(
            staged_tickets,
            self.identity,
            self._lookups["label_map"],
            self._lookups["partners"],
            s.internal_domains,
            s.personal_domains,
            broadcast_row_limit=None,
            hot_emails=hot,
            salts=s.hot_key_salts,
        )

    def _inputs_key(self, tables: tuple[str, ...]) -> str:
        """A digest of the settings and of the files of some exports: names, sizes and times of change."""
        paths = [self.sources.path(t) for t in tables]
        # Only the listing is read, not the files.
        files = self.spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
        count, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        known = (MARTS_FORMAT, replace(self.settings, marts_dir=None), tables, count, total)
        return hashlib.sha256(repr(known).encode()).hexdigest()[:32]

    def _mart(self, name: str, tables: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
        """A mart from where it is published, or stored now for all reports over these exports."""
        if self.settings.marts_dir:
            return read_mart(self.spark, os.path.join(self.settings.marts_dir, name))
        return self._stored(name, tables, build)

    def _stored(self, name: str, tables: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
        """A relation stored once for the same exports and settings."""
        if not self.settings.store_marts or not has_work_dir(self.spark):
            return build()
        path = os.path.join(shared_work_dir(self.spark), "deskpulse", "stored_marts", name, self._inputs_key(tables))
        return read_mart(self.spark, path) if is_published(self.spark, path) else publish_mart(build(), path)

    @cached_property
    def merged_tickets(self) -> DataFrame:
        """The raw export with all update batches merged in; stored, since jobs read it several times."""
        merge = lambda: exports.upsert_ticket_updates(self.sources.tickets, self.sources.ticket_updates)
        return self._stored("merged_tickets", ("tickets", "ticket_updates"), merge).drop("exported_at")

    @cached_property
    def dim_requesters(self) -> DataFrame:
        return self._mart("dim_requesters", PLATFORM_TABLES, lambda: self.requesters_for(self.staged_tickets))

    @cached_property
    def fct_tickets(self) -> DataFrame:
        return self._mart("fct_tickets", (*PLATFORM_TABLES, "partner_label_map"), lambda: self.fct_for(self.staged_tickets))

    def volume_for(self, fct: DataFrame) -> DataFrame:
        return lookback.ticket_volume_by_close(
            self.staged_fund_closes, fct, self.staged_partners, self.as_of, self.settings.window_days
        )

    @cached_property
    def fct_ticket_volume_by_close(self) -> DataFrame:
        tables = (*PLATFORM_TABLES, "partner_label_map", "fund_closes")
        return self._mart("fct_ticket_volume_by_close", tables, lambda: self.volume_for(self.fct_tickets))

    # settings ------------------------------------------------------------
    @cached_property
    def as_of(self) -> date:
        """The reporting date: the configured one, else the newest staged ticket's date."""
        if self.settings.as_of is not None:
            return self.settings.as_of
        latest = self.staged_tickets.agg(F.max(F.col("created_at").cast("date")).alias("d")).first()
        if latest is None or latest["d"] is None:
            return date.today()
        return latest["d"]
