"""Ticket activity over time: daily, weekly and monthly counts, backlogs, bursts, spikes, rankings.

Window functions here only ever run over pre-aggregated rows whose number is
bounded by the calendar or by a small vocabulary (days per partner, distinct
ticket times per requester, distinct count values per partner, tags per
partner), never over raw ticket rows of one key. A requester or partner that
raises a third of all tickets therefore still fits in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import month_start, months_between_starts
from deskpulse.operators.lookback import close_window_days, counted_closes


def _rows(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def _share(df: DataFrame, part: str, by: list[str], name: str) -> DataFrame:
    """Add ``part / sum(part) over by`` using a grouped total joined back on ``by``."""
    keys = [F.col(k).alias(f"_t_{k}") for k in by]
    totals = df.groupBy(*keys).agg(F.sum(part).alias("_total"))
    cond = None
    for k in by:
        c = df[k].eqNullSafe(totals[f"_t_{k}"])
        cond = c if cond is None else cond & c
    out = df.join(totals, cond)
    return out.select(*df.columns, (F.col(part) / F.col("_total")).cast("double").alias(name))


def weekly_ticket_volume(fct: DataFrame) -> DataFrame:
    """Rows and resolved rows per (week starting Monday, requester class)."""
    return fct.groupBy("ticket_week", "requester_type").agg(
        _rows("ticket_rows"), F.count_if(F.col("is_resolved")).alias("resolved_rows")
    )


def monthly_partner_summary(fct: DataFrame, staged_partners: DataFrame) -> DataFrame:
    """Per (month, attributed partner): rows, resolved rows, mean hours, label-fallback rows."""
    agg = fct.groupBy("ticket_month", "partner_id").agg(
        _rows("ticket_rows"),
        F.count_if(F.col("is_resolved")).alias("resolved_rows"),
        F.avg(F.when(F.col("is_resolved"), F.col("resolution_time_hours"))).alias("avg_resolution_hours"),
        F.count_if(F.col("partner_resolution_source") == "label_fallback").alias("label_fallback_rows"),
    )
    partners = staged_partners.select(F.col("partner_id").alias("_pid"), "partner_name")
    return agg.join(partners, agg.partner_id == partners._pid, "left").select(
        "ticket_month", "partner_id", "partner_name", "ticket_rows", "resolved_rows",
        "avg_resolution_hours", "label_fallback_rows",
    )


def ticket_load_by_weekday(fct: DataFrame) -> DataFrame:
    """Rows per (day of week, priority) and their share of that weekday's rows."""
    agg = fct.groupBy("ticket_day_of_week", "priority").agg(_rows("ticket_rows"))
    return _share(agg, "ticket_rows", ["ticket_day_of_week"], "share_of_day")


def partner_resolution_provenance(fct: DataFrame) -> DataFrame:
    """Rows per (month, resolution source) and their share of the month."""
    agg = fct.groupBy("ticket_month", "partner_resolution_source").agg(_rows("ticket_rows"))
    return _share(agg, "ticket_rows", ["ticket_month"], "share")


def resolution_by_priority(fct: DataFrame) -> DataFrame:
    """Resolved rows per priority: with hours, mean and max hours, negative-hour rows."""
    h = F.col("resolution_time_hours")
    return fct.where(F.col("is_resolved")).groupBy("priority").agg(
        _rows("resolved_rows"),
        F.count(h).alias("with_hours"),
        F.avg(h).alias("avg_hours"),
        F.max(h).cast("long").alias("max_hours"),
        F.count_if(h < 0).alias("negative_rows"),
    )


def ticket_backlog_daily(fct: DataFrame) -> DataFrame:
    """Open tickets at the end of every day from the first to the last ticket day.

    Each ticket's open intervals ``[created, resolved)`` (open-ended when not
    resolved) are merged per ticket, turned into +1/-1 day deltas, summed per
    day and accumulated over the calendar, so nothing is expanded per open day.
    """
    created = F.col("created_at").cast("date")
    resolved = F.col("resolved_at").cast("date")
    intervals = (
        fct.select("ticket_id", created.alias("s"), resolved.alias("e"))
        .where(F.col("e").isNull() | (F.col("e") > F.col("s")))
        .distinct()
    )
    # Merge overlapping intervals of one ticket (islands): an interval starts a new
    # island when it begins after every earlier interval of the ticket has ended.
    far = F.lit(date(9999, 12, 31))
    w = Window.partitionBy("ticket_id").orderBy("s", F.col("e").asc_nulls_last())
    prev_end = F.max(F.coalesce(F.col("e"), far)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0))
    marked = marked.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = marked.groupBy("ticket_id", "_island").agg(
        F.min("s").alias("s"),
        F.max(F.coalesce(F.col("e"), far)).alias("e"),
    )
    deltas = islands.select(F.col("s").alias("day"), F.lit(1).alias("d")).unionByName(
        islands.where(F.col("e") < far).select(F.col("e").alias("day"), F.lit(-1).alias("d"))
    )
    per_day = deltas.groupBy(F.col("day").alias("_dd")).agg(F.sum("d").alias("delta"))
    firsts = fct.groupBy("ticket_id").agg(F.min(created).alias("_first"))
    opened = firsts.groupBy(F.col("_first").alias("_od")).agg(_rows("opened"))
    span = fct.agg(F.min(created).alias("lo"), F.max(created).alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = calendar.join(per_day, calendar.day == per_day._dd, "left").join(
        opened, calendar.day == opened._od, "left"
    )
    # One row per calendar day: the running sum is bounded by the date range.
    running = F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    )
    return out.select(
        "day",
        running.cast("long").alias("open_tickets"),
        F.coalesce(F.col("opened"), F.lit(0)).cast("long").alias("opened"),
    )


def close_window_overlap(fct: DataFrame, staged_closes: DataFrame, window_days: int = 30) -> DataFrame:
    """Tickets in the windows of two or more closes of their partner, with the close count.

    Closes are counted per partner and day first, so a ticket looks up one number.
    Only the few tickets whose rows differ in their date are joined to single closes.
    """
    close_days = close_window_days(counted_closes(staged_closes), window_days)
    tickets = fct.where(F.col("partner_id").isNotNull()).groupBy("ticket_id", "partner_id").agg(
        F.collect_set(F.to_date("created_at")).alias("days")
    )
    per_day = close_days.groupBy("partner_id", "day").agg(F.count_distinct("close_id").alias("close_count"))
    one_day = tickets.where(F.size("days") == 1).withColumn("day", F.col("days")[0]).join(per_day, ["partner_id", "day"])
    several = tickets.where(F.size("days") > 1).withColumn("day", F.explode("days")).join(close_days, ["partner_id", "day"])
    columns = ("ticket_id", "partner_id", "close_count")
    counted = several.groupBy("ticket_id", "partner_id").agg(F.count_distinct("close_id").alias("close_count"))
    return one_day.select(*columns).unionByName(counted.select(*columns)).where(F.col("close_count") >= 2)


def first_ticket_after_signup(fct: DataFrame, staged_investors: DataFrame) -> DataFrame:
    """Per investor on tickets: sign-up time, first ticket time and whole days between."""
    first = fct.where(F.col("investor_id").isNotNull()).groupBy("investor_id").agg(
        F.min("created_at").alias("first_ticket_at")
    )
    inv = staged_investors.select(F.col("investor_id").alias("_iid"), F.col("created_at").alias("signed_up_at"))
    joined = first.join(inv, first.investor_id == inv._iid, "left")
    return joined.select(
        "investor_id",
        "signed_up_at",
        "first_ticket_at",
        F.datediff(F.col("first_ticket_at").cast("date"), F.col("signed_up_at").cast("date"))
        .cast("int")
        .alias("days_to_first_ticket"),
    )


def signup_cohort_tickets(fct: DataFrame, staged_investors: DataFrame) -> DataFrame:
    """Ticket rows and active investors per (sign-up month, months since sign-up)."""
    inv = staged_investors.where(F.col("created_at").isNotNull()).select(
        F.col("investor_id").alias("_iid"), month_start(F.col("created_at")).alias("cohort_month")
    )
    sizes = inv.groupBy(F.col("cohort_month").alias("_cm")).agg(_rows("cohort_size"))
    # One row per (investor, month) before joining: a busy investor's tickets
    # collapse map-side, so the join sees no hot key.
    per_month = fct.where(F.col("investor_id").isNotNull()).groupBy("investor_id", "ticket_month").agg(
        _rows("_n")
    )
    joined = per_month.join(inv, per_month.investor_id == inv._iid)
    agg = joined.groupBy(
        "cohort_month",
        months_between_starts(F.col("ticket_month").cast("date"), F.col("cohort_month")).alias("month_offset"),
    ).agg(F.sum("_n").cast("long").alias("ticket_rows"), _rows("active_investors"))
    return agg.join(sizes, agg.cohort_month == sizes._cm).select(
        "cohort_month", "month_offset", "ticket_rows", "active_investors", "cohort_size"
    )


def requester_bursts(fct: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Bursts of each requester's tickets separated by more than ``gap_hours`` of quiet.

    Tickets are first reduced to distinct (email, time) points with a ticket
    count; the gap test then runs over those points, at most one per distinct
    ticket time, so a mailbox with very many tickets stays small per task.
    """
    firsts = (
        fct.where(F.col("requester_email").isNotNull())
        .groupBy("requester_email", "ticket_id")
        .agg(F.min("created_at").alias("t"))
    )
    points = firsts.groupBy("requester_email", "t").agg(_rows("n"))
    w = Window.partitionBy("requester_email").orderBy("t")
    prev = F.lag("t").over(w)
    gap = F.timestamp_diff("SECOND", prev, F.col("t"))
    starts = points.withColumn(
        "_new", F.when(prev.isNull() | (gap > F.lit(gap_hours * 3600)), 1).otherwise(0)
    )
    numbered = starts.withColumn("_burst", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("requester_email", "_burst").agg(
        F.min("t").alias("burst_start"), F.max("t").alias("burst_end"), F.sum("n").cast("long").alias("tickets")
    ).drop("_burst")


def ticket_spike_days(daily: DataFrame, lookback_days: int = 28, sigmas: float = 3.0, min_rows: int = 5) -> DataFrame:
    """Days whose count exceeds the trailing mean by ``sigmas`` population deviations.

    Missing days inside each partner's range count as zero; only days with a
    full ``lookback_days`` history are tested.
    """
    span = daily.groupBy("partner_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select("partner_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    d = daily.select(F.col("partner_id").alias("_p"), F.col("day").alias("_d"), "ticket_rows")
    filled = calendar.join(
        d, calendar.partner_id.eqNullSafe(d._p) & (calendar.day == d._d), "left"
    ).select("partner_id", "day", F.coalesce(F.col("ticket_rows"), F.lit(0)).cast("long").alias("ticket_rows"))
    w = Window.partitionBy("partner_id").orderBy("day").rowsBetween(-lookback_days, -1)
    stats = filled.select(
        "partner_id",
        "day",
        "ticket_rows",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("ticket_rows").over(w).alias("trailing_mean"),
        F.stddev_pop("ticket_rows").over(w).alias("trailing_std"),
    )
    return stats.where(
        (F.col("_n") == lookback_days)
        & (F.col("ticket_rows") > F.col("trailing_mean") + F.lit(sigmas) * F.col("trailing_std"))
        & (F.col("ticket_rows") >= min_rows)
    ).select("partner_id", "day", "ticket_rows", "trailing_mean", "trailing_std")


def top_tags_by_partner(fct: DataFrame, tags: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` tags per attributed partner by distinct tickets, ties by tag."""
    pairs = fct.select(F.col("ticket_id").alias("_tid"), "partner_id").distinct()
    counts = (
        pairs.join(tags, pairs._tid == tags.ticket_id)
        .groupBy("partner_id", "tag")
        .agg(_rows("tickets"))
    )
    # One row per (partner, tag): the ranking window is bounded by the tag vocabulary.
    w = Window.partitionBy("partner_id").orderBy(F.desc("tickets"), F.asc("tag"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("partner_id", "rank", "tag", "tickets")
    )


def tag_pairs(tags: DataFrame) -> DataFrame:
    """Distinct tickets per pair of different tags (tag_a < tag_b) raised together.

    Each ticket's tags form a short sorted list; its pairs are generated
    inside the row, so no self-join of the tag table is needed.
    """
    per_ticket = tags.groupBy("ticket_id").agg(F.array_sort(F.collect_set("tag")).alias("ts"))
    n = F.size("ts")
    idx = F.sequence(F.lit(0), n - 1)
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.filter(idx, lambda j: j > i),
                lambda j: F.struct(F.element_at("ts", i + 1).alias("a"), F.element_at("ts", j + 1).alias("b")),
            ),
        )
    )
    exploded = per_ticket.where(n >= 2).select("ticket_id", F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(_rows("tickets"))


def investor_rank_within_partner(fct: DataFrame) -> DataFrame:
    """Rows per (partner, investor) and the dense rank of that count within the partner.

    The dense rank of a count is one plus the number of larger distinct
    counts in the partner; ranking the distinct counts (few per partner)
    and joining back avoids a window over all investors of a busy partner.
    """
    counts = fct.where(F.col("investor_id").isNotNull()).groupBy("partner_id", "investor_id").agg(
        _rows("ticket_rows")
    )
    levels = counts.select(F.col("partner_id").alias("_p"), F.col("ticket_rows").alias("_r")).distinct()
    ranked = levels.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("_p").orderBy(F.desc("_r"))).cast("int")
    )
    return counts.join(
        ranked, counts.partner_id.eqNullSafe(ranked._p) & (counts.ticket_rows == ranked._r)
    ).select("partner_id", "investor_id", "ticket_rows", "rank")


def open_ticket_aging(fct: DataFrame, as_of: date) -> DataFrame:
    """Unresolved tickets per (partner, priority) with the oldest and mean age in days at ``as_of``."""
    per_ticket = fct.groupBy("ticket_id").agg(
        F.max(F.col("is_resolved").cast("int")).alias("_any_resolved"),
        F.min("created_at").alias("_first"),
    )
    open_ids = per_ticket.where(F.col("_any_resolved") == 0).select(
        F.col("ticket_id").alias("_tid"), F.datediff(F.lit(as_of), F.col("_first").cast("date")).alias("age")
    )
    groups = fct.select("ticket_id", "partner_id", "priority").distinct()
    joined = groups.join(open_ids, groups.ticket_id == open_ids._tid)
    return joined.groupBy("partner_id", "priority").agg(
        _rows("open_tickets"),
        F.max("age").cast("int").alias("oldest_days"),
        F.avg("age").alias("mean_age_days"),
    )


def close_pressure_index(volume: DataFrame, fct: DataFrame) -> DataFrame:
    """Each close's same-partner window count against its partner's average 30-day load."""
    day = F.col("created_at").cast("date")
    span = fct.agg((F.datediff(F.max(day), F.min(day)) + 1).alias("d")).scalar()
    per_partner = fct.where(F.col("partner_id").isNotNull()).groupBy(F.col("partner_id").alias("_pid")).agg(
        _rows("_rows")
    )
    joined = volume.join(per_partner, volume.partner_id == per_partner._pid, "left")
    baseline = (F.coalesce(F.col("_rows"), F.lit(0)) * F.lit(30) / span).cast("double")
    return joined.select(
        "close_id",
        "partner_id",
        "tickets_30d_before_close_same_partner",
        baseline.alias("baseline_30d"),
        F.when(F.col("partner_id").isNotNull() & (baseline != 0),
               F.col("tickets_30d_before_close_same_partner") / baseline).alias("pressure_index"),
    )


__all__ = [
    "weekly_ticket_volume",
    "monthly_partner_summary",
    "ticket_load_by_weekday",
    "partner_resolution_provenance",
    "resolution_by_priority",
    "ticket_backlog_daily",
    "close_window_overlap",
    "first_ticket_after_signup",
    "signup_cohort_tickets",
    "requester_bursts",
    "ticket_spike_days",
    "top_tags_by_partner",
    "tag_pairs",
    "investor_rank_within_partner",
    "open_ticket_aging",
    "close_pressure_index",
]


def resolution_within_targets(fct: DataFrame, targets_hours: tuple[int, int] = (48, 168)) -> DataFrame:
    """Per (partner, priority), resolved rows with hours and the share resolved within each target.

    Shares are over resolved rows with a resolution time. Rows resolved before
    they were created have no true one: they are left out and counted apart.
    """
    h = F.col("resolution_time_hours")
    fast, slow = targets_hours
    rows = fct.where(F.col("is_resolved") & h.isNotNull())
    agg = rows.groupBy("partner_id", "priority").agg(
        F.count_if(h >= 0).alias("resolved_rows"),
        F.count_if(h.between(0, fast)).alias("_fast"),
        F.count_if(h.between(0, slow)).alias("_slow"),
        F.count_if(h < 0).alias("resolved_before_creation"),
    )
    return agg.select(
        "partner_id",
        "priority",
        "resolved_rows",
        F.try_divide("_fast", "resolved_rows").cast("double").alias(f"share_within_{fast}h"),
        F.try_divide("_slow", "resolved_rows").cast("double").alias(f"share_within_{slow}h"),
        "resolved_before_creation",
    )


def ticket_reopen_rate(staged_versions: DataFrame, merged_fct: DataFrame) -> DataFrame:
    """Per attributed partner: tickets, tickets reopened across export versions, and their share.

    ``staged_versions`` holds every staged version of every ticket with its
    ``exported_at`` (NULL for the main export, which counts as oldest). A
    ticket is reopened when a version with status open or pending was
    exported strictly after one with status resolved or closed. The partner
    is that of the ticket's rows in ``merged_fct`` (the fact over the merged
    export); NULL is a group. Each ticket is judged by one aggregate over its
    versions, so no window runs over a ticket's rows.
    """
    floor_ts = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    at = F.coalesce(F.col("exported_at"), floor_ts)
    status = F.col("status")
    per_ticket = staged_versions.groupBy("ticket_id").agg(
        F.min(F.when(status.isin("resolved", "closed"), at)).alias("_first_done"),
        F.max(F.when(status.isin("open", "pending"), at)).alias("_last_open"),
    ).select(
        F.col("ticket_id").alias("_tid"),
        F.coalesce(F.col("_last_open") > F.col("_first_done"), F.lit(False)).alias("_reopened"),
    )
    partners = merged_fct.select("ticket_id", "partner_id").distinct()
    joined = partners.join(per_ticket, partners.ticket_id == per_ticket._tid, "left")
    return joined.groupBy("partner_id").agg(
        F.count_distinct("ticket_id").alias("tickets"),
        F.count_distinct(F.when(F.col("_reopened"), F.col("ticket_id"))).alias("reopened_tickets"),
    ).withColumn("reopen_share", (F.col("reopened_tickets") / F.col("tickets")).cast("double"))
