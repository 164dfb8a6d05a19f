"""Reference SQL (DuckDB dialect) for the staging views and marts.

Each constant is a self-contained query over the raw exports, registered as
views under their own names. The SQL states the rules directly: the close
volume counts compare every close with every ticket, so they check the
day-bucket plan the Spark job uses. The reporting date is the newest staged
ticket date, as in the jobs.
"""

from __future__ import annotations

_SERIAL_TS = "CAST(DATE '1899-12-30' + CAST(round(TRY_CAST({c} AS DOUBLE)) AS INTEGER) AS TIMESTAMP)"
_SERIAL_DATE = "(DATE '1899-12-30' + CAST(round(TRY_CAST({c} AS DOUBLE)) AS INTEGER))"


def _staged_tickets_select(source: str, extra: str = "") -> str:
    created = _SERIAL_TS.format(c="created_at")
    resolved = (
        "CASE WHEN trim(CAST(resolved_at AS VARCHAR), ' ') <> '' THEN "
        + _SERIAL_TS.format(c="resolved_at")
        + " END"
    )
    email = "lower(trim(requester_email, ' '))"
    return f"""SELECT
        CAST(ticket_id AS BIGINT) AS ticket_id,
        {email} AS requester_email,
        trim(requester_name, ' ') AS requester_name,
        trim(subject, ' ') AS subject,
        lower(trim(status, ' ')) AS status,
        lower(trim(priority, ' ')) AS priority,
        {created} AS created_at,
        {resolved} AS resolved_at,
        trim(tags, ' ') AS tags,
        CASE WHEN trim(partner_label, ' ') <> '' THEN lower(trim(partner_label, ' ')) END AS partner_label_raw,
        CAST(24 * date_diff('day', CAST({created} AS DATE), CAST({resolved} AS DATE)) AS BIGINT)
            AS resolution_time_hours,
        coalesce(lower(trim(status, ' ')) IN ('resolved', 'closed'), false) AS is_resolved,
        coalesce(ends_with({email}, '@northgate.example') OR ends_with({email}, '@northgate-uk.example'), false)
            AS is_internal{extra}
    FROM {source}"""


STAGED_TICKETS_CTE = f"staged_tickets AS ({_staged_tickets_select('tickets')})"

STAGED_PARTNERS_CTE = """staged_partners AS (
    SELECT partner_id, trim(partner_name, ' ') AS partner_name, lower(trim(partner_name, ' ')) AS partner_name_normalised,
           lower(trim(partner_type, ' ')) AS partner_type
    FROM partners)"""

STAGED_RMS_CTE = """staged_relationship_managers AS (
    SELECT rm_id, partner_id, trim(name, ' ') AS rm_name, lower(trim(email, ' ')) AS email
    FROM relationship_managers)"""

STAGED_INVESTORS_CTE = f"""staged_investors AS (
    SELECT investor_id, user_id, lower(trim(email, ' ')) AS email, trim(full_name, ' ') AS full_name, entity_id,
           trim(country, ' ') AS country, {_SERIAL_TS.format(c="created_at")} AS created_at, relationship_manager_id
    FROM investors)"""

STAGED_ENTITIES_CTE = """staged_entities AS (
    SELECT entity_id, trim(entity_name, ' ') AS entity_name, partner_id, lower(trim(entity_type, ' ')) AS entity_type,
           lower(trim(kyc_status, ' ')) AS kyc_status
    FROM entities)"""

STAGED_CLOSES_CTE = f"""staged_fund_closes AS (
    SELECT close_id, fund_id, trim(fund_name, ' ') AS fund_name, partner_id, CAST(close_number AS INTEGER) AS close_number,
           {_SERIAL_DATE.format(c="scheduled_close_date")} AS scheduled_close_date,
           lower(trim(close_status, ' ')) AS close_status,
           CAST(round(total_committed_aum) AS BIGINT) AS total_committed_aum_gbp
    FROM fund_closes)"""

LATEST_NAME_CTE = """latest_requester_name AS (
    SELECT requester_email, requester_name, created_at, ticket_id, ticket_count FROM (
        SELECT requester_email, requester_name, created_at, ticket_id,
               count(*) OVER (PARTITION BY requester_email) AS ticket_count,
               row_number() OVER (PARTITION BY requester_email
                                  ORDER BY created_at DESC, ticket_id DESC, requester_name DESC NULLS LAST) AS rn
        FROM staged_tickets) WHERE rn = 1)"""

# Everyone the platform knows by an address; an investor's address is not also an adviser's.
_KNOWN_PEOPLE_CTE = """known_people AS (
    SELECT inv.email, 'investor' AS role, inv.investor_id, inv.full_name, inv.relationship_manager_id,
           entity_id, ent.entity_type, ent.kyc_status, ent.partner_id,
           CAST(NULL AS VARCHAR) AS rm_id, CAST(NULL AS VARCHAR) AS rm_name
    FROM staged_investors inv LEFT JOIN staged_entities ent USING (entity_id)
    UNION ALL BY NAME
    SELECT email, 'relationship_manager' AS role, partner_id, rm_id, rm_name
    FROM staged_relationship_managers ANTI JOIN staged_investors USING (email))"""

_MAIL_DOMAINS_CTE = """mail_domains(domain, role) AS (
    VALUES ('northgate.example', 'internal'), ('northgate-uk.example', 'internal'),
           ('freemail.example', 'unknown_personal'), ('postbox.example', 'unknown_personal'),
           ('inbox.example', 'unknown_personal'), ('webmail.example', 'unknown_personal'),
           ('homemail.example', 'unknown_personal'))"""



def requesters_cte(name: str, names: str) -> str:
    """The requester dimension over a relation of latest names."""
    return f"""{name} AS (
    SELECT seen.requester_email, seen.requester_name,
           coalesce(person.role, mailbox.role, 'unknown_business') AS requester_type,
           person.investor_id, person.full_name AS investor_name, person.entity_id, person.entity_type,
           person.kyc_status, person.relationship_manager_id, person.rm_id, person.rm_name,
           person.partner_id, firm.partner_name, firm.partner_type
    FROM {names} seen
    LEFT JOIN known_people person ON person.email = seen.requester_email
    LEFT JOIN mail_domains mailbox ON mailbox.domain = regexp_extract(seen.requester_email, '@([^@]*)$', 1)
    LEFT JOIN staged_partners firm USING (partner_id))"""


DIM_REQUESTERS_CTE = ",\n".join(
    [_KNOWN_PEOPLE_CTE, _MAIL_DOMAINS_CTE, requesters_cte("dim_requesters", "latest_requester_name")]
)

def _fct_cte(name: str, tickets: str) -> str:
    """Tickets whose requester has a partner, then the others with the partner of their label."""
    return f"""{name}_requested AS (
    SELECT * EXCLUDE (is_internal, requester_name)
    FROM (SELECT * FROM {tickets} WHERE NOT is_internal)
    LEFT JOIN (SELECT * EXCLUDE (requester_name) FROM dim_requesters) USING (requester_email)),
{name}_attributed AS (
    SELECT *, 'email_match' AS partner_resolution_source FROM {name}_requested WHERE partner_id IS NOT NULL
    UNION ALL BY NAME
    SELECT open.* EXCLUDE (partner_id, partner_name, partner_type), label.partner_id,
           label.canonical_partner_name AS partner_name, firm.partner_type,
           if(label.partner_id IS NULL, 'unresolved', 'label_fallback') AS partner_resolution_source
    FROM (SELECT * FROM {name}_requested WHERE partner_id IS NULL) open
    LEFT JOIN partner_label_map label ON label.partner_label_normalised = open.partner_label_raw
    LEFT JOIN staged_partners firm ON firm.partner_id = label.partner_id),
{name} AS (
    SELECT ticket_id, requester_email, subject, status, priority, created_at, resolved_at, resolution_time_hours,
           is_resolved, tags, partner_label_raw, requester_type, investor_id, investor_name, rm_id, rm_name,
           entity_id, entity_type, kyc_status AS investor_kyc_status,
           relationship_manager_id AS investor_rm_id, partner_id, partner_name, partner_type,
           partner_resolution_source,
           CAST(date_trunc('month', created_at) AS TIMESTAMP) AS ticket_month,
           CAST(date_trunc('week', created_at) AS TIMESTAMP) AS ticket_week,
           CAST(dayofweek(created_at) AS INTEGER) AS ticket_day_of_week,
           CAST(hour(created_at) AS INTEGER) AS ticket_hour_of_day
    FROM {name}_attributed)"""


FCT_TICKETS_CTE = _fct_cte("fct_tickets", "staged_tickets")

AS_OF_CTE = "as_of AS (SELECT max(CAST(created_at AS DATE)) AS d FROM staged_tickets)"

# Tickets are counted per day and partner first; a close adds up the thirty days before it.
VOLUME_CTE = """partner_days AS (
    SELECT CAST(created_at AS DATE) AS day, partner_id, count(ticket_id) AS tickets,
           count(ticket_id) FILTER (requester_type = 'investor') AS by_investors,
           count(ticket_id) FILTER (requester_type = 'relationship_manager') AS by_advisers,
           count(ticket_id) FILTER (priority IN ('high', 'urgent')) AS pressing
    FROM fct_tickets GROUP BY ALL),
close_sums AS (
    SELECT close_id, sum(tickets) AS everyone, sum(tickets) FILTER (own) AS tickets,
           sum(by_investors) FILTER (own) AS by_investors, sum(by_advisers) FILTER (own) AS by_advisers,
           sum(pressing) FILTER (own) AS pressing
    FROM (SELECT close_id, d.*, d.partner_id = c.partner_id AS own
          FROM staged_fund_closes c
          JOIN partner_days d ON d.day BETWEEN c.scheduled_close_date - 30 AND c.scheduled_close_date - 1)
    GROUP BY close_id),
fct_ticket_volume_by_close AS (
    SELECT close_id, fund_id, fund_name, partner_id, partner_name, close_number, scheduled_close_date, close_status,
           total_committed_aum_gbp,
           CAST(date_diff('day', (SELECT d FROM as_of), scheduled_close_date) AS INTEGER) AS days_until_close,
           CAST(coalesce(tickets, 0) AS BIGINT) AS tickets_30d_before_close_same_partner,
           CAST(coalesce(everyone, 0) AS BIGINT) AS tickets_30d_before_close_all_partners,
           CAST(coalesce(by_investors, 0) AS BIGINT) AS investor_tickets_30d,
           CAST(coalesce(by_advisers, 0) AS BIGINT) AS rm_tickets_30d,
           CAST(coalesce(pressing, 0) AS BIGINT) AS high_priority_tickets_30d
    FROM staged_fund_closes LEFT JOIN close_sums USING (close_id) LEFT JOIN staged_partners USING (partner_id)
    WHERE close_status <> 'cancelled')"""

_STAGING = [
    STAGED_TICKETS_CTE,
    STAGED_PARTNERS_CTE,
    STAGED_RMS_CTE,
    STAGED_INVESTORS_CTE,
    STAGED_ENTITIES_CTE,
    STAGED_CLOSES_CTE,
]


def with_ctes(*ctes: str, select: str) -> str:
    """Join CTE fragments into one query."""
    return "WITH " + ",\n".join(ctes) + "\n" + select


MART_CTES = [*_STAGING, LATEST_NAME_CTE, DIM_REQUESTERS_CTE, FCT_TICKETS_CTE, AS_OF_CTE, VOLUME_CTE]

STAGE_TICKETS_SQL = with_ctes(STAGED_TICKETS_CTE, select="SELECT * FROM staged_tickets")
STAGE_PARTNERS_SQL = with_ctes(STAGED_PARTNERS_CTE, select="SELECT * FROM staged_partners")
STAGE_RELATIONSHIP_MANAGERS_SQL = with_ctes(STAGED_RMS_CTE, select="SELECT * FROM staged_relationship_managers")
STAGE_INVESTORS_SQL = with_ctes(STAGED_INVESTORS_CTE, select="SELECT * FROM staged_investors")
STAGE_ENTITIES_SQL = with_ctes(STAGED_ENTITIES_CTE, select="SELECT * FROM staged_entities")
STAGE_FUND_CLOSES_SQL = with_ctes(STAGED_CLOSES_CTE, select="SELECT * FROM staged_fund_closes")
STAGE_TICKET_UPDATES_SQL = (
    "WITH staged_ticket_updates AS ("
    + _staged_tickets_select("ticket_updates", extra=",\n        exported_at")
    + ")\nSELECT * FROM staged_ticket_updates"
)
LOAD_PARTNER_LABEL_MAP_SQL = (
    "SELECT partner_label_normalised, partner_id, canonical_partner_name FROM partner_label_map"
)
LATEST_REQUESTER_NAME_SQL = with_ctes(STAGED_TICKETS_CTE, LATEST_NAME_CTE, select="SELECT * FROM latest_requester_name")
DIM_REQUESTERS_SQL = with_ctes(*_STAGING, LATEST_NAME_CTE, DIM_REQUESTERS_CTE, select="SELECT * FROM dim_requesters")
FCT_TICKETS_SQL = with_ctes(
    *_STAGING, LATEST_NAME_CTE, DIM_REQUESTERS_CTE, FCT_TICKETS_CTE, select="SELECT * FROM fct_tickets"
)
FCT_TICKET_VOLUME_BY_CLOSE_SQL = with_ctes(*MART_CTES, select="SELECT * FROM fct_ticket_volume_by_close")
