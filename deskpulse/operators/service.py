"""How support serves requesters: reply times, waiting tickets, repeated contacts, close readiness.

Messages and ticket rows are reduced to one row per ticket (or per investor, tag
and day) before they are joined, so exact repeats and busy requesters collapse
inside each task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import hours_between, normalise
from deskpulse.operators.medians import exact_medians
from deskpulse.operators.reports import ticket_tags


def _messages(messages: DataFrame, *kinds: str) -> DataFrame:
    """Distinct (ticket, time) of the messages of these kinds."""
    return messages.where(normalise("kind").isin(*kinds)).select("ticket_id", "sent_at").distinct()


def open_ticket_ids(fct: DataFrame) -> DataFrame:
    """Ids of tickets none of whose rows is resolved."""
    return fct.groupBy("ticket_id").agg(F.bool_or("is_resolved").alias("_resolved")).where(~F.col("_resolved")).select("ticket_id")


def first_responses(messages: DataFrame) -> DataFrame:
    """Per ticket with a request: when it was opened and the hours to the first later reply (NULL: none yet)."""
    opened = _messages(messages, "request").groupBy("ticket_id").agg(F.min("sent_at").alias("opened_at"))
    replies = _messages(messages, "reply").withColumnRenamed("sent_at", "_reply")
    answered = opened.join(replies, "ticket_id", "left").groupBy("ticket_id", "opened_at").agg(
        F.min(F.when(F.col("_reply") >= F.col("opened_at"), F.col("_reply"))).alias("_first")
    )
    return answered.select("ticket_id", "opened_at", hours_between(F.col("opened_at"), F.col("_first")).alias("hours"))


def first_response_times(fct: DataFrame, messages: DataFrame) -> DataFrame:
    """Per partner and priority: tickets, how many were answered, and mean and median hours to the first reply.

    Tickets without a request message count as tickets only.
    """
    tickets = fct.select("ticket_id", "partner_id", "priority").distinct().join(first_responses(messages), "ticket_id", "left")
    # A day's replies differ by the minute, so each bin has few distinct values.
    medians = exact_medians(tickets, ("partner_id", "priority"), "hours", 24.0, "median_hours")
    medians = medians.withColumnsRenamed({"partner_id": "_partner", "priority": "_priority"})
    figures = tickets.groupBy("partner_id", "priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("hours").alias("answered_tickets"),
        F.count_if(F.col("opened_at").isNotNull() & F.col("hours").isNull()).alias("unanswered_tickets"),
        F.avg("hours").alias("mean_hours"),
    )
    same = F.col("partner_id").eqNullSafe(F.col("_partner")) & F.col("priority").eqNullSafe(F.col("_priority"))
    return figures.join(medians, same, "left").drop("_partner", "_priority")


def waiting_tickets(messages: DataFrame) -> DataFrame:
    """Tickets whose requester wrote after the last reply, with the first such message."""
    replied = _messages(messages, "reply").groupBy("ticket_id").agg(F.max("sent_at").alias("_replied"))
    asked = _messages(messages, "request", "follow_up").join(replied, "ticket_id", "left")
    unanswered = asked.where(F.col("_replied").isNull() | (F.col("sent_at") > F.col("_replied")))
    return unanswered.groupBy("ticket_id").agg(F.min("sent_at").alias("waiting_since"))


def reply_queue(fct: DataFrame, messages: DataFrame, staged_closes: DataFrame, as_of: date) -> DataFrame:
    """Open tickets waiting for a reply; those whose partner has the nearest upcoming close first."""
    closes = staged_closes.where((F.col("close_status") == "upcoming") & (F.col("scheduled_close_date") >= F.lit(as_of)))
    next_close = closes.groupBy("partner_id").agg(F.min("scheduled_close_date").alias("next_close_date"))
    waiting = open_ticket_ids(fct).join(waiting_tickets(messages), "ticket_id")
    rows = fct.select("ticket_id", "partner_id", "priority").distinct().join(waiting, "ticket_id")
    return (
        rows.join(next_close, "partner_id", "left")
        .select("ticket_id", "partner_id", "priority", "waiting_since", "next_close_date")
        .orderBy(F.asc_nulls_last("next_close_date"), "waiting_since")
    )


def close_readiness(
    staged_closes: DataFrame, staged_investors: DataFrame, staged_entities: DataFrame, fct: DataFrame
) -> DataFrame:
    """Per upcoming close: its partner's investors, those not cleared by KYC, and their open tickets.

    An investor counts for every upcoming close of the partner.
    """
    entities = staged_entities.where(F.col("partner_id").isNotNull()).select("entity_id", "partner_id", "kyc_status")
    investors = staged_investors.select("investor_id", "entity_id").join(entities, "entity_id").select(
        "partner_id", "investor_id", (~F.col("kyc_status").eqNullSafe("approved")).alias("uncleared")
    )
    sizes = investors.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("investors"), F.count_if("uncleared").alias("uncleared_investors")
    )
    raised = fct.select("investor_id", "ticket_id").distinct().join(open_ticket_ids(fct), "ticket_id", "left_semi")
    waiting = investors.where("uncleared").join(raised, "investor_id").groupBy("partner_id").agg(
        F.count_distinct("investor_id").alias("uncleared_with_open_tickets"),
        F.count_distinct("ticket_id").alias("open_tickets"),
    )
    out = staged_closes.where(F.col("close_status") == "upcoming").join(sizes, "partner_id", "left").join(waiting, "partner_id", "left")
    counts = ("investors", "uncleared_investors", "uncleared_with_open_tickets", "open_tickets")
    return out.select(
        "close_id", "fund_name", "partner_id", "scheduled_close_date", "total_committed_aum_gbp",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
    )


def _block(day: Column, days: int) -> Column:
    """The number of the block of ``days`` days that a date falls in."""
    return F.floor(F.unix_date(day) / days)


def follow_up_blocks(resolved: DataFrame, within_days: int) -> DataFrame:
    """Resolved tickets, once for each block with one of the ``within_days`` days after the resolution: two at most."""
    ends = F.array(_block(F.date_add("resolved", 1), within_days), _block(F.date_add("resolved", within_days), within_days))
    return resolved.withColumn("block", F.explode(F.array_distinct(ends)))


def repeat_contacts_by_topic(fct: DataFrame, within_days: int = 14) -> DataFrame:
    """Per topic, investors' resolved tickets and how many were followed by another one of theirs on it.

    Another ticket follows when it was created one to ``within_days`` days after
    the resolution. Created tickets are reduced to the lowest and highest id per
    investor, topic and day, which tells whether that day has another ticket.
    They meet the resolved ones by blocks of ``within_days`` days.
    """
    rows = fct.where(F.col("requester_type") == "investor").select(
        "ticket_id", "investor_id", F.to_date("created_at").alias("created"),
        F.when(F.col("is_resolved"), F.to_date("resolved_at")).alias("resolved"),
    ).distinct()
    tagged = rows.join(ticket_tags(fct), "ticket_id")
    created = tagged.groupBy("investor_id", "tag", F.col("created").alias("day")).agg(
        F.min("ticket_id").alias("_low"), F.max("ticket_id").alias("_high")
    )
    resolved = tagged.where(F.col("resolved").isNotNull()).select("ticket_id", "investor_id", "tag", "resolved").distinct()
    later = follow_up_blocks(resolved, within_days)
    created = created.withColumn("block", _block(F.col("day"), within_days))
    soon = F.col("day").between(F.date_add("resolved", 1), F.date_add("resolved", within_days))
    other = (F.col("_low") != F.col("ticket_id")) | (F.col("_high") != F.col("ticket_id"))
    repeated = later.join(created, ["investor_id", "tag", "block"]).where(soon & other).groupBy("tag").agg(
        F.count_distinct("ticket_id").alias("_repeated")
    )
    per_tag = resolved.groupBy("tag").agg(F.count_distinct("ticket_id").alias("resolved_tickets"))
    n = F.coalesce("_repeated", F.lit(0))
    return per_tag.join(repeated, "tag", "left").select(
        "tag", "resolved_tickets", n.alias("repeated_tickets"), (n / F.col("resolved_tickets")).alias("repeat_share")
    )
