"""Job settings: domain lists, window length and reporting date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Mailbox domains used by the company's own staff; tickets from them are internal.
INTERNAL_DOMAINS = ("northgate.example", "northgate-uk.example")

# Free personal mailbox providers; an unmatched requester on one of these is
# an unknown private person rather than an unknown organisation.
PERSONAL_DOMAINS = (
    "freemail.example",
    "postbox.example",
    "inbox.example",
    "webmail.example",
    "homemail.example",
)

# Allowed values of the enumerated columns, after normalisation.
TICKET_STATUSES = ("open", "pending", "resolved", "closed")
TICKET_PRIORITIES = ("low", "medium", "high", "urgent")
PARTNER_TYPES = ("wealth_manager", "fund_manager", "family_office")
ENTITY_TYPES = ("individual", "corporate", "trust", "pension_fund")
KYC_STATUSES = ("approved", "pending", "expired", "rejected")
CLOSE_STATUSES = ("upcoming", "completed", "cancelled")
REQUESTER_TYPES = (
    "investor",
    "relationship_manager",
    "internal",
    "unknown_personal",
    "unknown_business",
)
EXTERNAL_REQUESTER_TYPES = tuple(t for t in REQUESTER_TYPES if t != "internal")
RESOLUTION_SOURCES = ("email_match", "label_fallback", "unresolved")

RESOLVED_STATUSES = ("resolved", "closed")
HIGH_PRIORITIES = ("high", "urgent")


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the jobs.

    ``as_of`` fixes the reporting date used for days-until-close and ages.
    When it is ``None`` the jobs use the date of the newest staged ticket, so
    rebuilding the same export always gives the same result.
    """

    internal_domains: tuple[str, ...] = INTERNAL_DOMAINS
    personal_domains: tuple[str, ...] = PERSONAL_DOMAINS
    window_days: int = 30
    as_of: date | None = None
    upcoming_horizon_days: int = 60
    # Lookup tables larger than this many rows are joined without a broadcast.
    broadcast_row_limit: int = 100_000
    # A requester email with at least this share of ticket rows is spread over
    # ``hot_key_salts`` tasks when tickets are joined to identities.
    hot_key_share: float = 0.01
    hot_key_salts: int = 32
    # Folder of marts published by the nightly job, which reports then read.
    marts_dir: str | None = None
    # Without ``marts_dir``, reports store each mart they need once for the same
    # exports and settings, and read it from then on. When off, every report
    # rebuilds its marts from the exports.
    store_marts: bool = True

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError("window_days must be at least 1")


DEFAULT_SETTINGS = Settings()
