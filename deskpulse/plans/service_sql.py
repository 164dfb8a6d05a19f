"""Reference SQL (DuckDB dialect) for the jobs in ``service``, in the most literal form."""

from __future__ import annotations

from deskpulse.plans.incremental_sql import MERGED_MART_CTES
from deskpulse.plans.marts_sql import MART_CTES, with_ctes
from deskpulse.plans.reports_sql import TICKET_TAGS_CTE

_MESSAGES_CTE = "messages AS (SELECT ticket_id, lower(trim(kind, ' ')) AS kind, sent_at FROM ticket_messages)"

_OPEN_TICKETS_CTE = """open_tickets AS (
    SELECT DISTINCT ticket_id FROM fct_tickets
    WHERE ticket_id NOT IN (SELECT ticket_id FROM fct_tickets WHERE is_resolved))"""

FIRST_RESPONSE_TIMES_SQL = with_ctes(
    *MART_CTES,
    _MESSAGES_CTE,
    """created AS (SELECT ticket_id, min(sent_at) AS opened FROM messages WHERE kind = 'request' GROUP BY ticket_id)""",
    """answers AS (
    SELECT c.ticket_id, epoch(min(m.sent_at) - any_value(c.opened)) / 3600.0 AS hours
    FROM created c JOIN messages m ON m.ticket_id = c.ticket_id AND m.kind = 'reply' AND m.sent_at >= c.opened
    GROUP BY c.ticket_id)""",
    select="""SELECT partner_id, priority, count(*) AS tickets, count(hours) AS answered_tickets,
       count(*) FILTER (opened IS NOT NULL AND hours IS NULL) AS unanswered_tickets,
       avg(hours) AS mean_hours, median(hours) AS median_hours
FROM (SELECT DISTINCT ticket_id, partner_id, priority FROM fct_tickets)
LEFT JOIN created USING (ticket_id) LEFT JOIN answers USING (ticket_id)
GROUP BY partner_id, priority""",
)

REPLY_QUEUE_BEFORE_CLOSE_SQL = with_ctes(
    *MERGED_MART_CTES,
    _MESSAGES_CTE,
    _OPEN_TICKETS_CTE,
    """waiting AS (
    SELECT ticket_id, min(sent_at) AS waiting_since FROM messages asked
    WHERE kind IN ('request', 'follow_up') AND NOT EXISTS (
        FROM messages answer WHERE answer.ticket_id = asked.ticket_id AND answer.kind = 'reply' AND answer.sent_at >= asked.sent_at)
    GROUP BY ticket_id)""",
    select="""SELECT DISTINCT ticket_id, f.partner_id, f.priority, waiting_since,
       (SELECT min(scheduled_close_date) FROM staged_fund_closes c
        WHERE c.partner_id = f.partner_id AND close_status = 'upcoming' AND scheduled_close_date >= DATE '2026-02-01') AS next_close_date
FROM fct_tickets f JOIN open_tickets USING (ticket_id) JOIN waiting USING (ticket_id)
ORDER BY next_close_date NULLS LAST, waiting_since""",
)

CLOSE_READINESS_SQL = with_ctes(
    *MART_CTES,
    _OPEN_TICKETS_CTE,
    """clients AS (
    SELECT e.partner_id, i.investor_id, e.kyc_status IS DISTINCT FROM 'approved' AS uncleared
    FROM staged_investors i JOIN staged_entities e ON e.entity_id = i.entity_id)""",
    select="""SELECT close_id, any_value(fund_name) AS fund_name, any_value(c.partner_id) AS partner_id,
       any_value(scheduled_close_date) AS scheduled_close_date, any_value(total_committed_aum_gbp) AS total_committed_aum_gbp,
       count(DISTINCT investor_id) AS investors,
       count(DISTINCT investor_id) FILTER (uncleared) AS uncleared_investors,
       count(DISTINCT investor_id) FILTER (uncleared AND ticket_id IS NOT NULL) AS uncleared_with_open_tickets,
       count(DISTINCT ticket_id) FILTER (uncleared) AS open_tickets
FROM staged_fund_closes c
LEFT JOIN clients ON clients.partner_id = c.partner_id
LEFT JOIN (SELECT DISTINCT investor_id, ticket_id FROM fct_tickets JOIN open_tickets USING (ticket_id)) USING (investor_id)
WHERE close_status = 'upcoming' GROUP BY close_id""",
)

REPEAT_CONTACTS_BY_TOPIC_SQL = with_ctes(
    *MART_CTES,
    TICKET_TAGS_CTE,
    """contacts AS (
    SELECT DISTINCT ticket_id, tag, investor_id, created_at, resolved_at, is_resolved
    FROM fct_tickets JOIN ticket_tags USING (ticket_id) WHERE requester_type = 'investor')""",
    select="""SELECT tag, count(DISTINCT ticket_id) AS resolved_tickets, count(DISTINCT ticket_id) FILTER (again) AS repeated_tickets,
       count(DISTINCT ticket_id) FILTER (again) / count(DISTINCT ticket_id) AS repeat_share
FROM (SELECT tag, ticket_id, EXISTS (
          FROM contacts later WHERE later.tag = c.tag AND later.investor_id = c.investor_id AND later.ticket_id <> c.ticket_id
          AND later.created_at > c.resolved_at AND later.created_at <= c.resolved_at + INTERVAL 14 DAY) AS again
      FROM contacts c WHERE is_resolved AND resolved_at IS NOT NULL)
GROUP BY tag""",
)
