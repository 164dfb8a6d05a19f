"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from __future__ import annotations

from deskpulse.plans.analysis_sql import UPSERT_TICKET_UPDATES_SQL
from deskpulse.plans.incremental_sql import MERGED_TICKET_VOLUME_BY_CLOSE_SQL

# After the whole stream the ticket state is the merged export.
STREAMING_TICKET_STATE_SQL = UPSERT_TICKET_UPDATES_SQL

# After the whole stream the close counts are those of the merged export.
STREAMING_CLOSE_PRESSURE_SQL = MERGED_TICKET_VOLUME_BY_CLOSE_SQL

STREAMING_EXPORT_MONITOR_SQL = """WITH d AS (SELECT *, CAST(exported_at AS DATE) AS export_date FROM ticket_updates)
SELECT export_date, count(*) AS rows, count(DISTINCT ticket_id) AS distinct_tickets,
       count(DISTINCT CASE WHEN ticket_id NOT IN (SELECT ticket_id FROM tickets) THEN ticket_id END) AS new_tickets,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM d d2 WHERE d2.export_date = d.export_date))
           AS repeated_rows
FROM d GROUP BY export_date"""
