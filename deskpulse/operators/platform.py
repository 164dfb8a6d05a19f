"""Analyses joining tickets with the platform tables and the label lookup.

Per-key counts are aggregated before any join, so each join matches one
aggregated row per key rather than every ticket row; lookups are broadcast
only behind a size check.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import CLOSE_STATUSES
from deskpulse.functions import email_domain, month_start
from deskpulse.operators.joins import bounded_broadcast
from deskpulse.operators.lookback import counted_closes
from deskpulse.operators.quality import relationship_violations
from deskpulse.operators.resolve import investors_with_entities


def _rows(name: str):
    return F.count(F.lit(1)).alias(name)


def email_collisions(staged_investors: DataFrame, staged_rms: DataFrame) -> DataFrame:
    """Non-NULL platform emails held by two or more investor or adviser records."""
    inv = staged_investors.select("email", F.lit(1).alias("i"), F.lit(0).alias("r"))
    rms = staged_rms.select("email", F.lit(0).alias("i"), F.lit(1).alias("r"))
    return (
        inv.unionByName(rms)
        .where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.sum("i").cast("long").alias("investor_count"), F.sum("r").cast("long").alias("rm_count"))
        .where(F.col("investor_count") + F.col("rm_count") >= 2)
    )


def label_email_conflicts(fct: DataFrame, label_map: DataFrame, broadcast_row_limit: int = 100_000) -> DataFrame:
    """Email-matched rows whose label maps, in the lookup, to a different partner."""
    lookup = bounded_broadcast(
        label_map.select(F.col("partner_label_normalised").alias("_lm_label"), F.col("partner_id").alias("_lm_pid")),
        broadcast_row_limit,
    )
    rows = fct.where(F.col("partner_resolution_source") == "email_match").select("partner_label_raw", "partner_id")
    joined = rows.join(lookup, rows.partner_label_raw == lookup._lm_label)
    return (
        joined.where(~F.col("_lm_pid").eqNullSafe(F.col("partner_id")))
        .groupBy(
            "partner_label_raw",
            F.col("_lm_pid").alias("label_partner_id"),
            F.col("partner_id").alias("email_partner_id"),
        )
        .agg(_rows("ticket_rows"))
    )


def label_partner_votes(fct: DataFrame, label_map: DataFrame, broadcast_row_limit: int = 100_000) -> DataFrame:
    """For labels missing from the lookup, how email-matched tickets with them split by partner."""
    lookup = bounded_broadcast(
        label_map.select(F.col("partner_label_normalised").alias("_lm_label")), broadcast_row_limit
    )
    rows = fct.where(
        (F.col("partner_resolution_source") == "email_match") & F.col("partner_label_raw").isNotNull()
    ).select("partner_label_raw", "partner_id")
    missing = rows.join(lookup, rows.partner_label_raw == lookup._lm_label, "left_anti")
    votes = missing.groupBy("partner_label_raw", "partner_id").agg(_rows("votes"))
    totals = votes.groupBy(F.col("partner_label_raw").alias("_t_label")).agg(F.sum("votes").alias("_total"))
    return votes.join(totals, votes.partner_label_raw == totals._t_label).select(
        "partner_label_raw", "partner_id", "votes", (F.col("votes") / F.col("_total")).cast("double").alias("share")
    )


def propose_label_map_rows(fct: DataFrame, label_map: DataFrame, staged_partners: DataFrame, broadcast_row_limit: int = 100_000) -> DataFrame:
    """Per typed label, the partner that it most likely means, for staff to approve.

    Tickets whose partner is known by email vote for it. A partner is proposed
    when, at 95% confidence, more than half of all such tickets would be its own
    (the lower end of Wilson's interval); otherwise none is. The lookup itself has
    no say, so that proposals can be tested on the labels it has.
    """
    partners = staged_partners.select("partner_id").distinct()
    votes = fct.where(F.col("partner_label_raw").isNotNull()).groupBy("partner_label_raw", "partner_id", "partner_resolution_source").agg(_rows("n"))
    source = F.col("partner_resolution_source")
    known = votes.where(source == "email_match").join(partners, "partner_id", "left_semi")
    best = known.groupBy("partner_label_raw").agg(F.sum("n").alias("all"), F.max("n").alias("top"), F.max_by("partner_id", F.struct("n", "partner_id")).alias("_partner"))
    share, z = F.col("top") / F.col("all"), 1.96
    low = (share + z * z / (2 * F.col("all")) - z * F.sqrt((share * (1 - share) + z * z / (4 * F.col("all"))) / F.col("all"))) / (1 + z * z / F.col("all"))
    proposals = best.where(low > 0.5).select("partner_label_raw", F.col("_partner").alias("proposed_partner_id"))
    labels = votes.groupBy("partner_label_raw").agg(F.coalesce(F.sum(F.when(source == "unresolved", F.col("n"))), F.lit(0)).alias("unresolved_rows"))
    lookup = bounded_broadcast(label_map.select(F.col("partner_label_normalised").alias("partner_label_raw"), F.lit(True).alias("_listed")), broadcast_row_limit)
    return labels.join(lookup, "partner_label_raw", "left").join(proposals, "partner_label_raw", "left").select(
        "partner_label_raw", F.coalesce("_listed", F.lit(False)).alias("in_lookup"), "unresolved_rows", "proposed_partner_id"
    )


def unchecked_references(
    staged_investors: DataFrame, staged_rms: DataFrame, label_map: DataFrame, staged_partners: DataFrame
) -> DataFrame:
    """Dangling investor adviser ids and lookup partner ids, which the declared checks miss."""
    return relationship_violations(
        staged_investors, "staged_investors", "relationship_manager_id", staged_rms, "rm_id"
    ).unionByName(
        relationship_violations(label_map, "partner_label_map", "partner_id", staged_partners, "partner_id")
    )


def unmatched_business_domains(dim: DataFrame, staged_tickets: DataFrame) -> DataFrame:
    """Unknown business requesters grouped by email domain, with their ticket rows (internal included)."""
    emails = (
        dim.where((F.col("requester_type") == "unknown_business") & F.col("requester_email").isNotNull())
        .select(F.col("requester_email").alias("_email"))
        .distinct()
    )
    per_email = staged_tickets.groupBy("requester_email").agg(_rows("_rows"))
    joined = emails.join(per_email, emails._email == per_email.requester_email, "left")
    return joined.groupBy(email_domain(F.col("_email")).alias("domain")).agg(
        F.count(F.lit(1)).alias("email_count"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("ticket_rows"),
    )


def rm_workload(staged_rms: DataFrame, fct: DataFrame, staged_investors: DataFrame) -> DataFrame:
    """Per adviser: tickets raised, tickets of assigned investors, investors assigned."""
    raised = fct.where(F.col("rm_id").isNotNull()).groupBy(F.col("rm_id").alias("_k1")).agg(_rows("tickets_raised"))
    inv_t = fct.where(F.col("investor_rm_id").isNotNull()).groupBy(F.col("investor_rm_id").alias("_k2")).agg(
        _rows("investor_tickets")
    )
    assigned = (
        staged_investors.where(F.col("relationship_manager_id").isNotNull())
        .groupBy(F.col("relationship_manager_id").alias("_k3"))
        .agg(_rows("investors_assigned"))
    )
    out = (
        staged_rms.join(raised, staged_rms.rm_id == raised._k1, "left")
        .join(inv_t, staged_rms.rm_id == inv_t._k2, "left")
        .join(assigned, staged_rms.rm_id == assigned._k3, "left")
    )
    return out.select(
        "rm_id",
        "partner_id",
        "rm_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("tickets_raised", "investor_tickets", "investors_assigned")],
    )


def kyc_status_ticket_rates(staged_investors: DataFrame, staged_entities: DataFrame, fct: DataFrame) -> DataFrame:
    """Investor counts and ticket rates per (entity type, KYC status); NULLs are groups."""
    inv = investors_with_entities(staged_investors, staged_entities).select("investor_id", "entity_type", "kyc_status")
    per_inv = fct.where(F.col("investor_id").isNotNull()).groupBy(F.col("investor_id").alias("_iid")).agg(
        _rows("_rows")
    )
    joined = inv.join(per_inv, inv.investor_id == per_inv._iid, "left")
    return (
        joined.groupBy("entity_type", "kyc_status")
        .agg(
            F.count(F.lit(1)).alias("investors"),
            F.count(F.col("_rows")).alias("investors_with_tickets"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("ticket_rows"),
        )
        .withColumn("tickets_per_investor", (F.col("ticket_rows") / F.col("investors")).cast("double"))
    )


def partner_scorecard(
    staged_partners: DataFrame,
    staged_entities: DataFrame,
    staged_investors: DataFrame,
    staged_rms: DataFrame,
    staged_closes: DataFrame,
    fct: DataFrame,
) -> DataFrame:
    """One row per partner: platform size, support load, resolution time and attribution mix."""
    def by_partner(df: DataFrame, key: str, *aggs) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_pid")).agg(*aggs)

    inv = investors_with_entities(staged_investors, staged_entities)
    src = F.col("partner_resolution_source")
    parts = [
        by_partner(staged_entities, "partner_id", _rows("entities")),
        by_partner(inv, "entity_partner_id", _rows("investors")),
        by_partner(staged_rms, "partner_id", _rows("rms")),
        by_partner(staged_closes, "partner_id", F.count_if(F.col("close_status") == "upcoming").alias("open_closes")),
        by_partner(
            fct,
            "partner_id",
            _rows("ticket_rows"),
            F.count_if(src == "email_match").alias("email_match_rows"),
            F.count_if(src == "label_fallback").alias("label_fallback_rows"),
            F.avg(F.when(F.col("is_resolved"), F.col("resolution_time_hours"))).alias("avg_resolution_hours"),
        ),
    ]
    out = staged_partners.select("partner_id", "partner_name")
    for i, p in enumerate(parts):
        p = p.withColumnRenamed("_pid", f"_pid{i}")
        out = out.join(p, out.partner_id == p[f"_pid{i}"], "left").drop(f"_pid{i}")
    counts = ("entities", "investors", "rms", "open_closes", "ticket_rows", "email_match_rows", "label_fallback_rows")
    return out.select(
        "partner_id",
        "partner_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "avg_resolution_hours",
    )


def fund_close_calendar(staged_closes: DataFrame) -> DataFrame:
    """Counted closes with a date, per (partner, month): closes, funds, committed pounds, upcoming."""
    d = F.col("scheduled_close_date")
    return (
        counted_closes(staged_closes)
        .where(d.isNotNull())
        .groupBy("partner_id", month_start(d).alias("month"))
        .agg(
            _rows("closes"),
            F.count_distinct("fund_id").alias("funds"),
            F.sum("total_committed_aum_gbp").cast("long").alias("committed_gbp"),
            F.count_if(F.col("close_status") == "upcoming").alias("upcoming"),
        )
    )


def dormant_investors(staged_investors: DataFrame, staged_entities: DataFrame, fct: DataFrame) -> DataFrame:
    """Investors on no external ticket, with their entity's partner."""
    with_ticket = fct.where(F.col("investor_id").isNotNull()).select(F.col("investor_id").alias("_iid")).distinct()
    inv = investors_with_entities(staged_investors, staged_entities).join(
        with_ticket, F.col("investor_id") == with_ticket._iid, "left_anti"
    )
    return inv.select(
        "investor_id", "email", "entity_id", F.col("entity_partner_id").alias("partner_id"), "created_at"
    )


def entity_rm_partner_mismatch(
    staged_investors: DataFrame, staged_entities: DataFrame, staged_rms: DataFrame
) -> DataFrame:
    """Investors whose adviser works for a different partner than the investor's entity."""
    inv = investors_with_entities(staged_investors, staged_entities).select(
        "investor_id", "relationship_manager_id", "entity_partner_id"
    )
    rms = staged_rms.select(F.col("rm_id"), F.col("partner_id").alias("rm_partner_id"))
    joined = inv.join(rms, inv.relationship_manager_id == rms.rm_id)
    return joined.where(
        F.col("entity_partner_id").isNotNull()
        & F.col("rm_partner_id").isNotNull()
        & (F.col("entity_partner_id") != F.col("rm_partner_id"))
    ).select("investor_id", "rm_id", "entity_partner_id", "rm_partner_id")


def shared_mailbox_candidates(staged_tickets: DataFrame, min_names: int = 3) -> DataFrame:
    """Emails used under at least ``min_names`` distinct names (trimmed, lower-cased).

    Distinct names are counted from (email, name) pairs deduplicated first,
    so a busy mailbox never has its rows gathered in one task.
    """
    rows = staged_tickets.where(F.col("requester_email").isNotNull())
    per_email = rows.groupBy("requester_email").agg(
        F.count_distinct(F.lower(F.trim(F.col("requester_name")))).alias("distinct_names"),
        _rows("ticket_rows"),
    )
    total = staged_tickets.agg(F.count(F.lit(1))).scalar()
    return per_email.where(F.col("distinct_names") >= min_names).select(
        "requester_email",
        "distinct_names",
        "ticket_rows",
        (F.col("ticket_rows") / total).cast("double").alias("share_of_all_rows"),
    )


def close_status_consistency(staged_closes: DataFrame, as_of: date) -> DataFrame:
    """Closes whose status is missing, unknown or at odds with the date at ``as_of``."""
    s, d = F.col("close_status"), F.col("scheduled_close_date")
    rules: Sequence[tuple[str, object]] = [
        ("null_status", s.isNull()),
        ("null_date", d.isNull()),
        ("completed_in_future", (s == "completed") & (d > F.lit(as_of))),
        ("upcoming_in_past", (s == "upcoming") & (d < F.lit(as_of))),
        ("unknown_status", s.isNotNull() & ~s.isin(*CLOSE_STATUSES)),
    ]
    issues = F.filter(
        F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules]),
        lambda x: x.isNotNull(),
    )
    return (
        staged_closes.select("close_id", "close_status", "scheduled_close_date", issues.alias("issues"))
        .where(F.size("issues") > 0)
    )


def internal_ticket_audit(staged_tickets: DataFrame) -> DataFrame:
    """Internal tickets per staff domain and month: rows and distinct requesters."""
    return (
        staged_tickets.where(F.col("is_internal"))
        .groupBy(
            email_domain(F.col("requester_email")).alias("domain"),
            month_start(F.col("created_at")).alias("month"),
        )
        .agg(_rows("ticket_rows"), F.count_distinct("requester_email").alias("requesters"))
    )


def ticket_date_anomalies(staged_with_raw_created: DataFrame) -> DataFrame:
    """Monthly counts of date problems over every export row, repeats included.

    Expects staged tickets carrying the raw creation serial as ``raw_created_at``
    (see ``staging.stage_tickets_keeping``), so each row is tested against its
    own raw value.
    """
    raw = F.col("raw_created_at").try_cast("double")
    hours, resolved, flag = F.col("resolution_time_hours"), F.col("resolved_at"), F.col("is_resolved")
    return staged_with_raw_created.groupBy(month_start(F.col("created_at")).alias("month")).agg(
        _rows("rows"),
        F.count_if(hours < 0).alias("resolved_before_created"),
        F.count_if(flag & resolved.isNull()).alias("resolved_without_date"),
        F.count_if(~flag & resolved.isNotNull()).alias("date_without_resolution"),
        F.count_if(raw != F.floor(raw)).alias("time_of_day_dropped"),
    )


def label_variants_by_partner(
    raw_tickets: DataFrame, label_map: DataFrame, broadcast_row_limit: int = 100_000
) -> DataFrame:
    """Per lookup partner: distinct label spellings as typed, the normalised labels they become, and rows.

    Shows how much the lookup's normalisation (trim and lower case) absorbs
    for each partner, and which partners' labels are typed most
    inconsistently. Only labels the lookup maps are counted.
    """
    typed = raw_tickets.select(
        F.col("partner_label").alias("typed"), F.lower(F.trim(F.col("partner_label"))).alias("label")
    ).where(F.col("label") != F.lit(""))
    lookup = bounded_broadcast(
        label_map.select(F.col("partner_label_normalised").alias("_lm_label"), "partner_id"), broadcast_row_limit
    )
    mapped = typed.join(lookup, typed.label == lookup._lm_label)
    return mapped.groupBy("partner_id").agg(
        F.count_distinct("typed").alias("typed_variants"),
        F.count_distinct("label").alias("normalised_labels"),
        _rows("ticket_rows"),
    )
