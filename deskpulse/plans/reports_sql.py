"""Reference SQL (DuckDB dialect) for the report jobs, over the raw exports."""

from __future__ import annotations

from deskpulse.plans.marts_sql import MART_CTES, STAGED_INVESTORS_CTE, STAGED_TICKETS_CTE, with_ctes

TICKET_TAGS_CTE = r"""ticket_tags AS (
    SELECT DISTINCT ticket_id, tag FROM (
        SELECT ticket_id,
               lower(regexp_replace(unnest(string_split(coalesce(tags, ''), ',')),
                                    '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS tag
        FROM fct_tickets)
    WHERE tag <> '')"""

_REPORT_CTES = [*MART_CTES, TICKET_TAGS_CTE]

TOP_INVESTORS_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT investor_name, partner_name, count(*) AS ticket_count
FROM fct_tickets WHERE requester_type = 'investor'
GROUP BY investor_name, partner_name ORDER BY ticket_count DESC""",
)

INVESTOR_TOPICS_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT tags, count(*) AS ticket_count
FROM fct_tickets WHERE requester_type = 'investor'
GROUP BY tags ORDER BY ticket_count DESC""",
)

RESOLUTION_BY_PARTNER_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT partner_name, round(avg(resolution_time_hours), 1) AS avg_resolution_hrs
FROM fct_tickets WHERE is_resolved
GROUP BY partner_name ORDER BY avg_resolution_hrs DESC""",
)

UPCOMING_CLOSES_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT close_id, fund_name, partner_name, scheduled_close_date, days_until_close,
       tickets_30d_before_close_same_partner, high_priority_tickets_30d
FROM fct_ticket_volume_by_close
WHERE close_status = 'upcoming' AND days_until_close BETWEEN 0 AND 60
ORDER BY scheduled_close_date""",
)

TICKET_TAGS_SQL = with_ctes(*_REPORT_CTES, select="SELECT ticket_id, tag FROM ticket_tags")

INVESTOR_SUPPORT_SUMMARY_SQL = with_ctes(
    *_REPORT_CTES,
    select="""SELECT s.investor_id, s.investor_name, s.ticket_count, b.tag AS most_common_tag,
       s.avg_resolution_hours, s.last_ticket_at
FROM (
    SELECT investor_id, max(investor_name) AS investor_name, count(DISTINCT ticket_id) AS ticket_count,
           avg(resolution_time_hours) AS avg_resolution_hours, max(created_at) AS last_ticket_at
    FROM fct_tickets WHERE requester_type = 'investor' GROUP BY investor_id) s
LEFT JOIN (
    SELECT investor_id, tag FROM (
        SELECT p.investor_id, t.tag,
               row_number() OVER (PARTITION BY p.investor_id ORDER BY count(*) DESC, t.tag) AS rn
        FROM (SELECT DISTINCT investor_id, ticket_id FROM fct_tickets WHERE requester_type = 'investor') p
        JOIN ticket_tags t ON t.ticket_id = p.ticket_id
        GROUP BY p.investor_id, t.tag)
    WHERE rn = 1) b ON b.investor_id = s.investor_id""",
)

REQUESTER_MIX_SQL = with_ctes(
    *MART_CTES,
    select="""SELECT requester_type, email_count, email_count / sum(email_count) OVER () AS share
FROM (SELECT requester_type, CAST(count(DISTINCT coalesce(requester_email, chr(0) || 'null')) AS BIGINT) AS email_count
      FROM dim_requesters GROUP BY requester_type)""",
)

LABEL_COVERAGE_SQL = with_ctes(
    STAGED_TICKETS_CTE,
    select="""SELECT t.partner_label_raw, t.ticket_rows, lm.partner_label_normalised IS NOT NULL AS in_lookup,
       lm.partner_id
FROM (SELECT partner_label_raw, count(*) AS ticket_rows FROM staged_tickets GROUP BY partner_label_raw) t
LEFT JOIN partner_label_map lm ON lm.partner_label_normalised = t.partner_label_raw""",
)

SOURCE_FRESHNESS_SQL = with_ctes(
    STAGED_TICKETS_CTE,
    STAGED_INVESTORS_CTE,
    """latest AS (
    SELECT 'tickets' AS source, max(created_at) AS latest_at FROM staged_tickets
    UNION ALL SELECT 'ticket_updates', max(exported_at) FROM ticket_updates
    UNION ALL SELECT 'investors', max(created_at) FROM staged_investors)""",
    "as_of AS (SELECT max(CAST(latest_at AS DATE)) AS d FROM latest)",
    select="""SELECT source, latest_at,
       CAST(date_diff('day', CAST(latest_at AS DATE), (SELECT d FROM as_of)) AS INTEGER) AS age_days,
       latest_at IS NULL OR date_diff('day', CAST(latest_at AS DATE), (SELECT d FROM as_of)) > 2 AS is_stale
FROM latest""",
)

TAG_COUNTS_BY_REQUESTER_TYPE_SQL = with_ctes(
    *_REPORT_CTES,
    select="""SELECT f.requester_type, t.tag, count(DISTINCT t.ticket_id) AS ticket_count
FROM (SELECT DISTINCT ticket_id, requester_type FROM fct_tickets) f
JOIN ticket_tags t ON t.ticket_id = f.ticket_id
GROUP BY f.requester_type, t.tag""",
)
