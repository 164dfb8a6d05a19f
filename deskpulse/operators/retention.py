"""Removal of the personal data of people who stopped writing long ago.

A person is all rows with the same requester email; a row without one stands
alone. People expire together with all their rows, once every one of these is
resolved and old. What is known through the email, such as the partner, stays in
the ticket mart, so no report that names nobody changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSONAL_COLUMNS = ("requester_email", "subject", "investor_id", "investor_name", "rm_id", "rm_name", "entity_id", "investor_rm_id")
EXPORT_PERSONAL_COLUMNS = ("requester_email", "requester_name", "subject")


def _is_done(keep_from: date) -> Column:
    return F.coalesce(F.col("is_resolved") & (F.col("created_at") < F.lit(keep_from)), F.lit(False))


def expired_emails(fct: DataFrame, keep_from: date) -> DataFrame:
    """Emails (``_email``) all of whose rows are resolved and were created before ``keep_from``."""
    named = fct.where(F.col("requester_email") != "")
    return named.groupBy(F.col("requester_email").alias("_email")).agg(F.bool_and(_is_done(keep_from)).alias("_gone")).where("_gone")


def _blanked(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.withColumns({c: F.when(~F.col("is_expired"), F.col(c)) for c in columns})


def _flagged(rows: DataFrame, external: DataFrame, keep_from: date) -> DataFrame:
    """Rows of staged tickets or of the mart with ``is_expired``, as all external tickets tell.

    Only an old, resolved row can expire, so no other is sent to meet the expired emails.
    """
    alone = F.coalesce(F.col("requester_email"), F.lit("")) == ""
    done = rows.where(_is_done(keep_from))
    found = done.join(expired_emails(external, keep_from), F.col("requester_email") == F.col("_email"), "left")
    flagged = found.withColumn("is_expired", alone | F.col("_gone").isNotNull()).drop("_email", "_gone")
    return flagged.unionByName(rows.where(~_is_done(keep_from)).withColumn("is_expired", F.lit(False)))


def expire_tickets(fct: DataFrame, keep_from: date, external: DataFrame | None = None) -> DataFrame:
    """The ticket mart with ``is_expired``, and without personal data in expired rows.

    ``external`` has the staged tickets that the mart was built from, which tell
    who stopped writing as the mart does, but need no identities. Rows that expired before
    have no email left and are old and resolved, so they stay expired.
    """
    return _blanked(_flagged(fct, fct if external is None else external, keep_from), PERSONAL_COLUMNS)


def expire_export(staged: DataFrame, raw_columns: dict[str, str], external: DataFrame, keep_from: date) -> DataFrame:
    """The raw export with ``is_expired``, and without email, name and subject in expired rows.

    ``staged`` has the staged tickets with their raw columns carried along;
    ``raw_columns`` maps each raw column to its name there. ``external`` has the
    external tickets among them, or the mart.
    """
    rows = _flagged(staged, external, keep_from).select(*(F.col(kept).alias(raw) for raw, kept in raw_columns.items()), "is_expired")
    return _blanked(rows, EXPORT_PERSONAL_COLUMNS)
