"""Reference SQL (DuckDB dialect) for the analysis jobs, over the raw exports.

Written directly from each job's rules, often in the most literal form (for
example the backlog counts every ticket on every day, and rankings use
window functions over whole groups), so it checks the Spark plans' shortcuts.
"""

from __future__ import annotations

from deskpulse.plans.marts_sql import (
    AS_OF_CTE,
    MART_CTES,
    STAGED_CLOSES_CTE,
    STAGED_ENTITIES_CTE,
    STAGED_INVESTORS_CTE,
    STAGED_PARTNERS_CTE,
    STAGED_RMS_CTE,
    STAGED_TICKETS_CTE,
    _staged_tickets_select,
    with_ctes,
)
from deskpulse.plans.reports_sql import TICKET_TAGS_CTE

_RAW_COLS = "ticket_id, requester_email, requester_name, subject, status, priority, created_at, resolved_at, tags, " \
            "partner_label"

DEDUPE_TICKET_EXPORT_SQL = f"SELECT {_RAW_COLS}, count(*) AS repeat_count FROM tickets GROUP BY ALL"

DUPLICATE_TICKET_VERSIONS_SQL = f"""SELECT ticket_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_versions
FROM (SELECT {_RAW_COLS}, count(*) AS n FROM tickets GROUP BY ALL)
GROUP BY ticket_id HAVING sum(n) > 1"""

UPSERT_TICKET_UPDATES_SQL = f"""WITH all_rows AS (
    SELECT {_RAW_COLS}, CAST(NULL AS TIMESTAMP) AS exported_at FROM tickets
    UNION ALL SELECT {_RAW_COLS}, exported_at FROM ticket_updates),
newest AS (SELECT ticket_id AS nid, max(exported_at) AS m FROM all_rows GROUP BY ticket_id)
SELECT DISTINCT a.* FROM all_rows a JOIN newest n ON a.ticket_id = n.nid
WHERE a.exported_at IS NOT DISTINCT FROM n.m"""

TICKET_VERSION_HISTORY_SQL = f"""WITH versions AS (
    SELECT DISTINCT {_RAW_COLS}, CAST(NULL AS TIMESTAMP) AS valid_from FROM tickets
    UNION ALL SELECT DISTINCT {_RAW_COLS}, exported_at FROM ticket_updates),
states AS (
    SELECT ticket_id AS id, valid_from, list_sort(list(to_json(struct_pack({", ".join(f"{c} := {c}" for c in _RAW_COLS.split(", "))})))) AS state
    FROM versions GROUP BY ticket_id, valid_from),
compared AS (
    SELECT *, lag(state) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS before FROM states),
remaining AS (
    SELECT id, valid_from AS begins, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM compared WHERE before IS NULL OR before <> state)
SELECT v.*, r.valid_to FROM versions v JOIN remaining r ON v.ticket_id = r.id AND v.valid_from IS NOT DISTINCT FROM r.begins"""

QUARANTINE_BAD_TICKETS_SQL = with_ctes(
    STAGED_TICKETS_CTE,
    select="""SELECT ticket_id, requester_email, status, priority, reasons FROM (
    SELECT t.*, list_filter([
        CASE WHEN count(*) OVER (PARTITION BY ticket_id) > 1 AND ticket_id IS NOT NULL THEN 'duplicate_ticket_id' END,
        CASE WHEN ticket_id IS NULL THEN 'null_ticket_id' END,
        CASE WHEN requester_email IS NULL THEN 'null_email' END,
        CASE WHEN status IS NOT NULL AND status NOT IN ('open', 'pending', 'resolved', 'closed') THEN 'bad_status' END,
        CASE WHEN priority IS NOT NULL AND priority NOT IN ('low', 'medium', 'high', 'urgent')
             THEN 'bad_priority' END], lambda x: x IS NOT NULL) AS reasons
    FROM staged_tickets t)
WHERE len(reasons) > 0""",
)

TICKET_DATE_ANOMALIES_SQL = (
    "WITH s AS ("
    + _staged_tickets_select("tickets", extra=",\n        tickets.created_at AS raw")
    + """)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE resolution_time_hours < 0) AS resolved_before_created,
       count(*) FILTER (WHERE is_resolved AND resolved_at IS NULL) AS resolved_without_date,
       count(*) FILTER (WHERE NOT is_resolved AND resolved_at IS NOT NULL) AS date_without_resolution,
       count(*) FILTER (WHERE TRY_CAST(raw AS DOUBLE) <> floor(TRY_CAST(raw AS DOUBLE))) AS time_of_day_dropped
FROM s GROUP BY 1"""
)

EMAIL_COLLISIONS_SQL = with_ctes(
    STAGED_INVESTORS_CTE,
    STAGED_RMS_CTE,
    select="""SELECT email, sum(i)::BIGINT AS investor_count, sum(r)::BIGINT AS rm_count FROM (
    SELECT email, 1 AS i, 0 AS r FROM staged_investors
    UNION ALL SELECT email, 0, 1 FROM staged_relationship_managers)
WHERE email IS NOT NULL GROUP BY email HAVING sum(i) + sum(r) >= 2""",
)

LABEL_EMAIL_CONFLICTS_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT f.partner_label_raw, lm.partner_id AS label_partner_id, f.partner_id AS email_partner_id,
       count(*) AS ticket_rows
FROM fct_tickets f JOIN partner_label_map lm ON lm.partner_label_normalised = f.partner_label_raw
WHERE f.partner_resolution_source = 'email_match' AND lm.partner_id IS DISTINCT FROM f.partner_id
GROUP BY ALL""",
)

LABEL_PARTNER_VOTES_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT partner_label_raw, partner_id, votes,
       votes / sum(votes) OVER (PARTITION BY partner_label_raw) AS share
FROM (SELECT partner_label_raw, partner_id, count(*) AS votes FROM fct_tickets
      WHERE partner_resolution_source = 'email_match' AND partner_label_raw IS NOT NULL
        AND partner_label_raw NOT IN (SELECT partner_label_normalised FROM partner_label_map)
      GROUP BY ALL)""",
)

UNCHECKED_REFERENCES_SQL = with_ctes(
    STAGED_INVESTORS_CTE,
    STAGED_RMS_CTE,
    STAGED_PARTNERS_CTE,
    select="""SELECT 'staged_investors' AS relation, 'relationship_manager_id' AS column_name,
       relationship_manager_id AS value, count(*) AS rows
FROM staged_investors WHERE relationship_manager_id IS NOT NULL
  AND relationship_manager_id NOT IN (SELECT rm_id FROM staged_relationship_managers WHERE rm_id IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'partner_label_map', 'partner_id', partner_id, count(*)
FROM partner_label_map WHERE partner_id IS NOT NULL
  AND partner_id NOT IN (SELECT partner_id FROM staged_partners WHERE partner_id IS NOT NULL)
GROUP BY ALL""",
)

UNMATCHED_BUSINESS_DOMAINS_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT CASE WHEN strpos(e, '@') > 0 THEN split_part(e, '@', -1) END AS domain,
       count(*) AS email_count,
       coalesce(sum((SELECT count(*) FROM staged_tickets t WHERE t.requester_email = e)), 0)::BIGINT AS ticket_rows
FROM (SELECT DISTINCT requester_email AS e FROM dim_requesters
      WHERE requester_type = 'unknown_business' AND requester_email IS NOT NULL)
GROUP BY 1""",
)

RM_WORKLOAD_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT r.rm_id, r.partner_id, r.rm_name,
       (SELECT count(*) FROM fct_tickets f WHERE f.rm_id = r.rm_id) AS tickets_raised,
       (SELECT count(*) FROM fct_tickets f WHERE f.investor_rm_id = r.rm_id) AS investor_tickets,
       (SELECT count(*) FROM staged_investors i WHERE i.relationship_manager_id = r.rm_id) AS investors_assigned
FROM staged_relationship_managers r""",
)

KYC_STATUS_TICKET_RATES_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT e.entity_type, e.kyc_status, count(*) AS investors,
       count(*) FILTER (WHERE n > 0) AS investors_with_tickets, sum(n)::BIGINT AS ticket_rows,
       sum(n) / count(*) AS tickets_per_investor
FROM (SELECT i.investor_id, i.entity_id,
             (SELECT count(*) FROM fct_tickets f WHERE f.investor_id = i.investor_id) AS n
      FROM staged_investors i) x
LEFT JOIN staged_entities e ON e.entity_id = x.entity_id
GROUP BY e.entity_type, e.kyc_status""",
)

PARTNER_SCORECARD_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT p.partner_id, p.partner_name,
    (SELECT count(*) FROM staged_entities e WHERE e.partner_id = p.partner_id) AS entities,
    (SELECT count(*) FROM staged_investors i JOIN staged_entities e ON e.entity_id = i.entity_id
      WHERE e.partner_id = p.partner_id) AS investors,
    (SELECT count(*) FROM staged_relationship_managers r WHERE r.partner_id = p.partner_id) AS rms,
    (SELECT count(*) FROM staged_fund_closes c WHERE c.partner_id = p.partner_id AND c.close_status = 'upcoming')
        AS open_closes,
    (SELECT count(*) FROM fct_tickets f WHERE f.partner_id = p.partner_id) AS ticket_rows,
    (SELECT count(*) FROM fct_tickets f WHERE f.partner_id = p.partner_id
        AND f.partner_resolution_source = 'email_match') AS email_match_rows,
    (SELECT count(*) FROM fct_tickets f WHERE f.partner_id = p.partner_id
        AND f.partner_resolution_source = 'label_fallback') AS label_fallback_rows,
    (SELECT avg(resolution_time_hours) FROM fct_tickets f WHERE f.partner_id = p.partner_id AND f.is_resolved)
        AS avg_resolution_hours
FROM staged_partners p""",
)

FUND_CLOSE_CALENDAR_SQL = with_ctes(
    STAGED_CLOSES_CTE,
    select="""SELECT partner_id, CAST(date_trunc('month', scheduled_close_date) AS DATE) AS month, count(*) AS closes,
       count(DISTINCT fund_id) AS funds, sum(total_committed_aum_gbp)::BIGINT AS committed_gbp,
       count(*) FILTER (WHERE close_status = 'upcoming') AS upcoming
FROM staged_fund_closes
WHERE close_status <> 'cancelled' AND scheduled_close_date IS NOT NULL
GROUP BY 1, 2""",
)

DORMANT_INVESTORS_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT i.investor_id, i.email, i.entity_id, e.partner_id, i.created_at
FROM staged_investors i LEFT JOIN staged_entities e ON e.entity_id = i.entity_id
WHERE NOT EXISTS (SELECT 1 FROM fct_tickets f WHERE f.investor_id = i.investor_id)""",
)

ENTITY_RM_PARTNER_MISMATCH_SQL = with_ctes(
    STAGED_INVESTORS_CTE,
    STAGED_ENTITIES_CTE,
    STAGED_RMS_CTE,
    select="""SELECT i.investor_id, r.rm_id, e.partner_id AS entity_partner_id, r.partner_id AS rm_partner_id
FROM staged_investors i
JOIN staged_relationship_managers r ON r.rm_id = i.relationship_manager_id
JOIN staged_entities e ON e.entity_id = i.entity_id
WHERE e.partner_id IS NOT NULL AND r.partner_id IS NOT NULL AND e.partner_id <> r.partner_id""",
)

SHARED_MAILBOX_CANDIDATES_SQL = with_ctes(
    STAGED_TICKETS_CTE,
    select="""SELECT requester_email, count(DISTINCT lower(trim(requester_name, ' '))) AS distinct_names,
       count(*) AS ticket_rows, count(*) / (SELECT count(*) FROM staged_tickets) AS share_of_all_rows
FROM staged_tickets WHERE requester_email IS NOT NULL
GROUP BY requester_email HAVING count(DISTINCT lower(trim(requester_name, ' '))) >= 3""",
)

CLOSE_STATUS_CONSISTENCY_SQL = with_ctes(
    STAGED_TICKETS_CTE,
    STAGED_CLOSES_CTE,
    AS_OF_CTE,
    select="""SELECT close_id, close_status, scheduled_close_date, issues FROM (
    SELECT c.*, list_filter([
        CASE WHEN close_status IS NULL THEN 'null_status' END,
        CASE WHEN scheduled_close_date IS NULL THEN 'null_date' END,
        CASE WHEN close_status = 'completed' AND scheduled_close_date > (SELECT d FROM as_of)
             THEN 'completed_in_future' END,
        CASE WHEN close_status = 'upcoming' AND scheduled_close_date < (SELECT d FROM as_of)
             THEN 'upcoming_in_past' END,
        CASE WHEN close_status NOT IN ('upcoming', 'completed', 'cancelled') THEN 'unknown_status' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM staged_fund_closes c)
WHERE len(issues) > 0""",
)

INTERNAL_TICKET_AUDIT_SQL = with_ctes(
    STAGED_TICKETS_CTE,
    select="""SELECT split_part(requester_email, '@', -1) AS domain,
       CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS ticket_rows,
       count(DISTINCT requester_email) AS requesters
FROM staged_tickets WHERE is_internal GROUP BY 1, 2""",
)

PARTNER_DAILY_TICKETS_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT partner_id, CAST(created_at AS DATE) AS day, count(*) AS ticket_rows,
       count(*) FILTER (WHERE requester_type = 'investor') AS investor_rows,
       count(*) FILTER (WHERE requester_type = 'relationship_manager') AS rm_rows,
       count(*) FILTER (WHERE priority IN ('high', 'urgent')) AS high_priority_rows
FROM fct_tickets GROUP BY 1, 2""",
)

WEEKLY_TICKET_VOLUME_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT ticket_week, requester_type, count(*) AS ticket_rows,
       count(*) FILTER (WHERE is_resolved) AS resolved_rows
FROM fct_tickets GROUP BY 1, 2""",
)

MONTHLY_PARTNER_SUMMARY_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT f.ticket_month, f.partner_id, p.partner_name, f.ticket_rows, f.resolved_rows,
       f.avg_resolution_hours, f.label_fallback_rows
FROM (SELECT ticket_month, partner_id, count(*) AS ticket_rows, count(*) FILTER (WHERE is_resolved) AS resolved_rows,
             avg(resolution_time_hours) FILTER (WHERE is_resolved) AS avg_resolution_hours,
             count(*) FILTER (WHERE partner_resolution_source = 'label_fallback') AS label_fallback_rows
      FROM fct_tickets GROUP BY 1, 2) f
LEFT JOIN staged_partners p ON p.partner_id = f.partner_id""",
)

TICKET_LOAD_BY_WEEKDAY_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT ticket_day_of_week, priority, count(*) AS ticket_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY ticket_day_of_week) AS share_of_day
FROM fct_tickets GROUP BY 1, 2""",
)

PARTNER_RESOLUTION_PROVENANCE_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT ticket_month, partner_resolution_source, count(*) AS ticket_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY ticket_month) AS share
FROM fct_tickets GROUP BY 1, 2""",
)

RESOLUTION_BY_PRIORITY_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT priority, count(*) AS resolved_rows, count(resolution_time_hours) AS with_hours,
       avg(resolution_time_hours) AS avg_hours, max(resolution_time_hours) AS max_hours,
       count(*) FILTER (WHERE resolution_time_hours < 0) AS negative_rows
FROM fct_tickets WHERE is_resolved GROUP BY priority""",
)

TICKET_BACKLOG_DAILY_SQL = with_ctes(
    *MART_CTES,
    """days AS (SELECT CAST(unnest(generate_series(min(created_at), max(created_at), INTERVAL 1 DAY)) AS DATE) AS day
             FROM fct_tickets)""",
    select="""SELECT d.day,
    (SELECT count(DISTINCT ticket_id) FROM fct_tickets f
      WHERE CAST(f.created_at AS DATE) <= d.day
        AND (f.resolved_at IS NULL OR CAST(f.resolved_at AS DATE) > d.day)) AS open_tickets,
    (SELECT count(*) FROM (SELECT ticket_id, min(CAST(created_at AS DATE)) AS fd FROM fct_tickets GROUP BY 1) x
      WHERE x.fd = d.day) AS opened
FROM days d""",
)

CLOSE_WINDOW_OVERLAP_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT f.ticket_id, f.partner_id, count(DISTINCT c.close_id) AS close_count
FROM fct_tickets f JOIN staged_fund_closes c
  ON c.partner_id = f.partner_id
 AND f.created_at >= CAST(c.scheduled_close_date - INTERVAL 30 DAY AS TIMESTAMP)
 AND f.created_at < CAST(c.scheduled_close_date AS TIMESTAMP)
WHERE c.close_status <> 'cancelled' AND c.scheduled_close_date IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT c.close_id) >= 2""",
)

FIRST_TICKET_AFTER_SIGNUP_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT f.investor_id, i.created_at AS signed_up_at, f.first_ticket_at,
       CAST(date_diff('day', CAST(i.created_at AS DATE), CAST(f.first_ticket_at AS DATE)) AS INTEGER)
           AS days_to_first_ticket
FROM (SELECT investor_id, min(created_at) AS first_ticket_at FROM fct_tickets
      WHERE investor_id IS NOT NULL GROUP BY 1) f
LEFT JOIN staged_investors i ON i.investor_id = f.investor_id""",
)

SIGNUP_COHORT_TICKETS_SQL = with_ctes(
    *MART_CTES,
    """cohorts AS (SELECT investor_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month
                FROM staged_investors WHERE created_at IS NOT NULL)""",
    select="""SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, CAST(f.ticket_month AS DATE)) AS INTEGER) AS month_offset,
       count(*) AS ticket_rows, count(DISTINCT f.investor_id) AS active_investors,
       (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size
FROM fct_tickets f JOIN cohorts c ON c.investor_id = f.investor_id
GROUP BY 1, 2""",
)

REQUESTER_BURSTS_SQL = with_ctes(
    *MART_CTES,
    """firsts AS (SELECT requester_email, ticket_id, min(created_at) AS t FROM fct_tickets
               WHERE requester_email IS NOT NULL GROUP BY 1, 2)""",
    """marked AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 72 HOUR THEN 1 ELSE 0
                  END AS new_burst
               FROM firsts WINDOW w AS (PARTITION BY requester_email ORDER BY t, ticket_id))""",
    """numbered AS (SELECT *, sum(new_burst) OVER (PARTITION BY requester_email ORDER BY t, ticket_id
                                                 ROWS UNBOUNDED PRECEDING) AS b FROM marked)""",
    select="""SELECT requester_email, min(t) AS burst_start, max(t) AS burst_end, count(*) AS tickets
FROM numbered GROUP BY requester_email, b""",
)

TICKET_SPIKE_DAYS_SQL = with_ctes(
    *MART_CTES,
    """daily AS (SELECT partner_id, CAST(created_at AS DATE) AS day, count(*) AS n FROM fct_tickets GROUP BY 1, 2)""",
    """filled AS (
    SELECT s.partner_id, s.day, coalesce(d.n, 0) AS n FROM (
        SELECT partner_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM daily GROUP BY partner_id) s
    LEFT JOIN daily d ON d.partner_id IS NOT DISTINCT FROM s.partner_id AND d.day = s.day)""",
    """stats AS (
    SELECT partner_id, day, n, count(*) OVER w AS k, avg(n) OVER w AS m, stddev_pop(n) OVER w AS sd
    FROM filled WINDOW w AS (PARTITION BY partner_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))""",
    select="""SELECT partner_id, day, n AS ticket_rows, m AS trailing_mean, sd AS trailing_std
FROM stats WHERE k = 28 AND n > m + 3 * sd AND n >= 5""",
)

TOP_TAGS_BY_PARTNER_SQL = with_ctes(
    *MART_CTES,
    TICKET_TAGS_CTE,
    select="""SELECT partner_id, rnk AS rank, tag, tickets FROM (
    SELECT partner_id, tag, tickets,
           CAST(row_number() OVER (PARTITION BY partner_id ORDER BY tickets DESC, tag) AS INTEGER) AS rnk
    FROM (SELECT p.partner_id, t.tag, count(DISTINCT t.ticket_id) AS tickets
          FROM (SELECT DISTINCT ticket_id, partner_id FROM fct_tickets) p
          JOIN ticket_tags t ON t.ticket_id = p.ticket_id GROUP BY 1, 2))
WHERE rnk <= 3""",
)

TAG_PAIRS_SQL = with_ctes(
    *MART_CTES,
    TICKET_TAGS_CTE,
    select="""SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.ticket_id) AS tickets
FROM ticket_tags a JOIN ticket_tags b ON a.ticket_id = b.ticket_id AND a.tag < b.tag
GROUP BY 1, 2""",
)

INVESTOR_RANK_WITHIN_PARTNER_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT partner_id, investor_id, ticket_rows,
       CAST(dense_rank() OVER (PARTITION BY partner_id ORDER BY ticket_rows DESC) AS INTEGER) AS rank
FROM (SELECT partner_id, investor_id, count(*) AS ticket_rows FROM fct_tickets
      WHERE investor_id IS NOT NULL GROUP BY 1, 2)""",
)

OPEN_TICKET_AGING_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT g.partner_id, g.priority, count(*) AS open_tickets,
       CAST(max(o.age) AS INTEGER) AS oldest_days, avg(o.age) AS mean_age_days
FROM (SELECT DISTINCT ticket_id, partner_id, priority FROM fct_tickets) g
JOIN (SELECT ticket_id, date_diff('day', CAST(min(created_at) AS DATE), (SELECT d FROM as_of)) AS age
      FROM fct_tickets GROUP BY ticket_id HAVING NOT bool_or(is_resolved)) o ON o.ticket_id = g.ticket_id
GROUP BY 1, 2""",
)

CLOSE_PRESSURE_INDEX_SQL = with_ctes(
    *MART_CTES,
    """span AS (SELECT date_diff('day', CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE)) + 1 AS d
             FROM fct_tickets)""",
    select="""SELECT v.close_id, v.partner_id, v.tickets_30d_before_close_same_partner,
       b.baseline AS baseline_30d,
       CASE WHEN v.partner_id IS NOT NULL AND b.baseline <> 0
            THEN v.tickets_30d_before_close_same_partner / b.baseline END AS pressure_index
FROM fct_ticket_volume_by_close v,
LATERAL (SELECT (SELECT count(*) FROM fct_tickets f WHERE f.partner_id = v.partner_id) * 30.0
                / (SELECT d FROM span) AS baseline) b""",
)


LABEL_VARIANTS_BY_PARTNER_SQL = """SELECT lm.partner_id, count(DISTINCT t.partner_label) AS typed_variants,
       count(DISTINCT lower(trim(t.partner_label, ' '))) AS normalised_labels, count(*) AS ticket_rows
FROM tickets t JOIN partner_label_map lm ON lm.partner_label_normalised = lower(trim(t.partner_label, ' '))
WHERE lower(trim(t.partner_label, ' ')) <> ''
GROUP BY lm.partner_id"""

RESOLUTION_WITHIN_TARGETS_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT partner_id, priority, count(*) FILTER (resolution_time_hours >= 0) AS resolved_rows,
       avg(CAST(resolution_time_hours <= 48 AS INTEGER)) FILTER (resolution_time_hours >= 0) AS share_within_48h,
       avg(CAST(resolution_time_hours <= 168 AS INTEGER)) FILTER (resolution_time_hours >= 0) AS share_within_168h,
       count(*) FILTER (resolution_time_hours < 0) AS resolved_before_creation
FROM fct_tickets WHERE is_resolved AND resolution_time_hours IS NOT NULL
GROUP BY partner_id, priority""",
)
