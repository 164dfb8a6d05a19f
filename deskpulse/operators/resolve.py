"""Identity resolution: who raised each ticket, decided by email in priority order.

1. an investor with that email (investor);
2. otherwise a relationship manager with that email (relationship_manager);
3. otherwise a staff domain (internal), a personal mailbox provider
   (unknown_personal), or anything else (unknown_business).

Matching is exact on the normalised email. Nothing is guessed: a requester
without a platform record keeps NULL identity fields.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import INTERNAL_DOMAINS, PERSONAL_DOMAINS
from deskpulse.functions import on_domains
from deskpulse.operators.joins import bounded_broadcast, salted_left_join

DIM_REQUESTER_COLUMNS = (
    "requester_email",
    "requester_name",
    "requester_type",
    "investor_id",
    "investor_name",
    "entity_id",
    "entity_type",
    "kyc_status",
    "relationship_manager_id",
    "rm_id",
    "rm_name",
    "partner_id",
    "partner_name",
    "partner_type",
)


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    payload: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``key`` holding the values of its greatest row by ``order_by``.

    Ordering is lexicographic over ``order_by`` with NULL lowest. This is a
    plain aggregation (``max`` over a struct), not a window: partial
    aggregation collapses each key inside its map task, so one very busy key
    never lands whole in a single task.
    """
    fields = list(order_by) + [p for p in payload if p not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    aggs = [best]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col("_best")[c].alias(c) for c in fields]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(cols)


def latest_requester_name(staged_tickets: DataFrame) -> DataFrame:
    """Per requester email, the name on its most recent ticket.

    Most recent means greatest ``created_at``, then greatest ``ticket_id``,
    then greatest name (NULL lowest). ``ticket_count`` counts the email's rows.
    NULL is one email value and empty text another.
    """
    latest = latest_per_key(
        staged_tickets,
        "requester_email",
        order_by=("created_at", "ticket_id", "requester_name"),
        payload=(),
        count_as="ticket_count",
    )
    return latest.select("requester_email", "requester_name", "created_at", "ticket_id", "ticket_count")


def investors_with_entities(staged_investors: DataFrame, staged_entities: DataFrame) -> DataFrame:
    """Investors with their entity's partner, type and KYC status (NULL when the entity is missing)."""
    entities = staged_entities.select(
        F.col("entity_id").alias("_e_entity_id"),
        F.col("partner_id").alias("entity_partner_id"),
        "entity_type",
        "kyc_status",
    )
    inv = staged_investors.select(
        "investor_id", "email", "full_name", "entity_id", "relationship_manager_id", "created_at"
    )
    return inv.join(entities, inv.entity_id == entities._e_entity_id, "left").drop("_e_entity_id")


def classify_requester(
    is_investor: Column,
    is_rm: Column,
    email: Column,
    internal_domains: Iterable[str],
    personal_domains: Iterable[str],
) -> Column:
    """First match wins: investor, relationship_manager, internal, unknown_personal, unknown_business."""
    return (
        F.when(F.coalesce(is_investor, F.lit(False)), F.lit("investor"))
        .when(F.coalesce(is_rm, F.lit(False)), F.lit("relationship_manager"))
        .when(on_domains(email, internal_domains), F.lit("internal"))
        .when(on_domains(email, personal_domains), F.lit("unknown_personal"))
        .otherwise(F.lit("unknown_business"))
    )


IDENTITY_COLUMNS = (
    "investor_id",
    "investor_name",
    "entity_id",
    "entity_type",
    "kyc_status",
    "relationship_manager_id",
    "rm_id",
    "rm_name",
    "partner_id",
    "partner_name",
    "partner_type",
)


def identity_by_email(
    staged_investors: DataFrame,
    staged_entities: DataFrame,
    staged_rms: DataFrame,
    staged_partners: DataFrame,
    broadcast_row_limit: int | None = 100_000,
) -> DataFrame:
    """Platform identities keyed by normalised email, in priority order.

    One row per investor with a non-NULL email; then one row per
    relationship manager whose email no investor has. ``matched_as`` says
    which. The partner is the investor's entity's partner, else the
    adviser's; its name and type come from the partner table.
    """
    inv = investors_with_entities(staged_investors, staged_entities).where(F.col("email").isNotNull())
    investors = inv.select(
        F.col("email").alias("_id_email"),
        F.lit("investor").alias("matched_as"),
        "investor_id",
        F.col("full_name").alias("investor_name"),
        "entity_id",
        "entity_type",
        "kyc_status",
        "relationship_manager_id",
        F.lit(None).cast("string").alias("rm_id"),
        F.lit(None).cast("string").alias("rm_name"),
        F.col("entity_partner_id").alias("partner_id"),
    )
    taken = inv.select(F.col("email").alias("_taken")).distinct()
    rms = staged_rms.where(F.col("email").isNotNull())
    rms = rms.join(taken, rms.email == taken._taken, "left_anti").select(
        F.col("email").alias("_id_email"),
        F.lit("relationship_manager").alias("matched_as"),
        *[F.lit(None).cast("string").alias(c) for c in
          ("investor_id", "investor_name", "entity_id", "entity_type", "kyc_status", "relationship_manager_id")],
        "rm_id",
        "rm_name",
        "partner_id",
    )
    partners = bounded_broadcast(
        staged_partners.select(F.col("partner_id").alias("_p_partner_id"), "partner_name", "partner_type"),
        broadcast_row_limit,
    )
    ids = investors.unionByName(rms)
    return ids.join(partners, ids.partner_id == partners._p_partner_id, "left").drop("_p_partner_id")


def attach_identity(
    df: DataFrame,
    identity: DataFrame,
    internal_domains: Iterable[str],
    personal_domains: Iterable[str],
    email_col: str = "requester_email",
    hot_emails: list | None = None,
    salts: int = 1,
    salt_from: list[str] | None = None,
) -> DataFrame:
    """Left-join identities on the email and classify the requester.

    Rows multiply once per matching identity. An unmatched non-NULL email is
    classified by its domain; a NULL email matches nothing and gets a NULL
    class. Rows of ``hot_emails`` (mailboxes with a large share of rows) are
    spread over ``salts`` join tasks.
    """
    joined = salted_left_join(
        df, identity, email_col, "_id_email", hot_emails or [], salts, salt_from or df.columns
    )
    email = F.col(email_col)
    rtype = F.when(email.isNull(), F.lit(None).cast("string")).otherwise(
        classify_requester(
            F.col("matched_as") == "investor",
            F.col("matched_as") == "relationship_manager",
            email,
            tuple(internal_domains),
            tuple(personal_domains),
        )
    )
    return joined.withColumn("requester_type", rtype).drop("_id_email", "matched_as")


def dim_requesters(
    staged_tickets: DataFrame,
    identity: DataFrame,
    internal_domains: Iterable[str] = INTERNAL_DOMAINS,
    personal_domains: Iterable[str] = PERSONAL_DOMAINS,
) -> DataFrame:
    """One row per ticket requester email (all tickets, internal included).

    An email shared by several investors gives one row per investor; without
    an investor, one row per matching relationship manager. ``identity`` is
    ``identity_by_email``. The NULL email is one requester, classified
    ``unknown_business``.
    """
    emails = latest_requester_name(staged_tickets).select("requester_email", "requester_name")
    resolved = attach_identity(emails, identity, internal_domains, personal_domains)
    null_email = F.col("requester_email").isNull()
    return resolved.select(
        "requester_email",
        "requester_name",
        F.when(null_email, F.lit("unknown_business")).otherwise(F.col("requester_type")).alias("requester_type"),
        *IDENTITY_COLUMNS[:8],
        *IDENTITY_COLUMNS[8:],
    )
