"""Stable pseudonyms for people in published tables."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What analysts may see of the ticket mart beside the two keys: no names, addresses, free text or ids of people.
SHARED_COLUMNS = (
    "requester_type", "status", "priority", "created_at", "resolved_at", "resolution_time_hours", "is_resolved", "tags",
    "entity_type", "investor_kyc_status", "partner_id", "partner_name", "partner_type", "partner_resolution_source",
)


def keyed_pseudonym(column: str, secret: str) -> Column:
    """HMAC-SHA-256 of a text column under ``secret``, as lowercase hex; NULL stays NULL.

    This runs in Python on Arrow batches, because a native expression would show
    the secret as a literal in query plans and event logs.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret that is not empty")
    # A key of its own for each column, so that keys can't be matched across columns.
    key = hmac.new(secret.encode(), column.encode(), hashlib.sha256).digest()

    def pseudonyms(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(key, v.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return F.pandas_udf(pseudonyms, "string")(F.col(column))


def pseudonymised_tickets(fct: DataFrame, secret: str) -> DataFrame:
    """Every row of the ticket mart with keys in place of requesters and investors, and without free text."""
    return fct.select(
        "ticket_id",
        keyed_pseudonym("requester_email", secret).alias("requester_key"),
        keyed_pseudonym("investor_id", secret).alias("investor_key"),
        *SHARED_COLUMNS,
    )
