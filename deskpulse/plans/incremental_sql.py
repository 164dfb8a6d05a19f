"""Reference SQL (DuckDB dialect) for jobs whose result is defined on the merged ticket export.

The merged export keeps, per ticket, the distinct rows with the newest
``exported_at`` (export rows count as older than any batch). Marts over it are
the ordinary marts with the merged rows in place of the export.
"""

from __future__ import annotations

from deskpulse.plans import marts_sql
from deskpulse.plans.analysis_sql import UPSERT_TICKET_UPDATES_SQL

MERGED_TICKETS_CTE = "merged_tickets AS (" + UPSERT_TICKET_UPDATES_SQL.replace("\n", "\n    ") + ")"

_STAGED_MERGED_CTE = "staged_tickets AS (" + marts_sql._staged_tickets_select("merged_tickets") + ")"

# The reporting date stays the newest ticket date of the main export.
_EXPORT_AS_OF_CTE = """as_of AS (
    SELECT max(DATE '1899-12-30' + CAST(round(TRY_CAST(created_at AS DOUBLE)) AS INTEGER)) AS d FROM tickets)"""


def _merged_ctes() -> list[str]:
    ctes = []
    for cte in marts_sql.MART_CTES:
        if cte == marts_sql.STAGED_TICKETS_CTE:
            ctes += [MERGED_TICKETS_CTE, _STAGED_MERGED_CTE]
        elif cte == marts_sql.AS_OF_CTE:
            ctes.append(_EXPORT_AS_OF_CTE)
        else:
            ctes.append(cte)
    return ctes


MERGED_MART_CTES = _merged_ctes()

INCREMENTAL_REFRESH_FCT_TICKETS_SQL = marts_sql.with_ctes(*MERGED_MART_CTES, select="SELECT * FROM fct_tickets")

MERGED_TICKET_VOLUME_BY_CLOSE_SQL = marts_sql.with_ctes(
    *MERGED_MART_CTES, select="SELECT * FROM fct_ticket_volume_by_close"
)

MERGED_DIM_REQUESTERS_SQL = marts_sql.with_ctes(*MERGED_MART_CTES, select="SELECT * FROM dim_requesters")

_BEFORE_CTES = [
    marts_sql.STAGED_TICKETS_CTE,
    marts_sql.STAGED_PARTNERS_CTE,
    marts_sql.STAGED_RMS_CTE,
    marts_sql.STAGED_INVESTORS_CTE,
    marts_sql.STAGED_ENTITIES_CTE,
    marts_sql.LATEST_NAME_CTE,
    marts_sql.DIM_REQUESTERS_CTE,
]
_AFTER_CTES = [
    MERGED_TICKETS_CTE,
    "staged_after AS (" + marts_sql._staged_tickets_select("merged_tickets") + ")",
    marts_sql.LATEST_NAME_CTE.replace("latest_requester_name AS", "latest_after AS").replace(
        "FROM staged_tickets)", "FROM staged_after)"
    ),
    marts_sql.requesters_cte("dim_after", "latest_after"),
]

DIM_REQUESTERS_CHANGES_SQL = marts_sql.with_ctes(
    *_BEFORE_CTES,
    *_AFTER_CTES,
    """differing AS (
    SELECT requester_email FROM (SELECT * FROM dim_requesters EXCEPT SELECT * FROM dim_after)
    UNION SELECT requester_email FROM (SELECT * FROM dim_after EXCEPT SELECT * FROM dim_requesters))""",
    select="""SELECT d.requester_email,
       CASE WHEN b.k IS NULL THEN 'added' WHEN a.k IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.t AS old_requester_type, a.t AS new_requester_type, b.n AS old_requester_name, a.n AS new_requester_name
FROM differing d
LEFT JOIN (SELECT requester_email AS e, 1 AS k, max(requester_type) AS t, max(requester_name) AS n
           FROM dim_requesters GROUP BY requester_email) b ON b.e IS NOT DISTINCT FROM d.requester_email
LEFT JOIN (SELECT requester_email AS e, 1 AS k, max(requester_type) AS t, max(requester_name) AS n
           FROM dim_after GROUP BY requester_email) a ON a.e IS NOT DISTINCT FROM d.requester_email""",
)

TICKET_REOPEN_RATE_SQL = marts_sql.with_ctes(
    *MERGED_MART_CTES,
    "versions AS (" + marts_sql._staged_tickets_select("tickets", extra=",\n        CAST(NULL AS TIMESTAMP) AS exported_at")
    + "\n    UNION ALL " + marts_sql._staged_tickets_select("ticket_updates", extra=",\n        exported_at") + ")",
    """per_ticket AS (
    SELECT ticket_id,
           coalesce(max(coalesce(exported_at, TIMESTAMP '0001-01-01')) FILTER (WHERE status IN ('open', 'pending'))
                    > min(coalesce(exported_at, TIMESTAMP '0001-01-01')) FILTER (WHERE status IN ('resolved', 'closed')),
                    false) AS reopened
    FROM versions GROUP BY ticket_id)""",
    select="""SELECT f.partner_id, count(DISTINCT f.ticket_id) AS tickets,
       count(DISTINCT CASE WHEN p.reopened THEN f.ticket_id END) AS reopened_tickets,
       count(DISTINCT CASE WHEN p.reopened THEN f.ticket_id END) / count(DISTINCT f.ticket_id) AS reopen_share
FROM (SELECT DISTINCT ticket_id, partner_id FROM fct_tickets) f
LEFT JOIN per_ticket p ON p.ticket_id = f.ticket_id
GROUP BY f.partner_id""",
)
