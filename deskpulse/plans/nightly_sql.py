"""Reference SQL (DuckDB dialect) for the data checks, written out from the declared suite.

Relations are the staged views, the three marts and the lookup, defined as
CTEs over the raw exports.
"""

from __future__ import annotations

from deskpulse.plans.marts_sql import MART_CTES, with_ctes
from deskpulse.plans.nightly import DECLARED_CHECKS


def _values(values: tuple[str, ...]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _unique(c) -> str:
    return (f"SELECT '{c.relation}' AS relation, '{c.column}' AS column_name, CAST({c.column} AS VARCHAR) AS value, "
            f"count(*) AS occurrences FROM {c.relation} WHERE {c.column} IS NOT NULL "
            f"GROUP BY {c.column} HAVING count(*) > 1")


def _not_null(c) -> str:
    return (f"SELECT '{c.relation}' AS relation, '{c.column}' AS column_name, count(*) AS null_rows "
            f"FROM {c.relation} WHERE {c.column} IS NULL HAVING count(*) > 0")


def _accepted(c) -> str:
    return (f"SELECT '{c.relation}' AS relation, '{c.column}' AS column_name, CAST({c.column} AS VARCHAR) AS value, "
            f"count(*) AS rows FROM {c.relation} WHERE {c.column} IS NOT NULL "
            f"AND {c.column} NOT IN ({_values(c.values)}) GROUP BY {c.column}")


def _orphans(c) -> str:
    return (f"SELECT '{c.relation}' AS relation, '{c.column}' AS column_name, CAST({c.column} AS VARCHAR) AS value, "
            f"count(*) AS rows FROM {c.relation} WHERE {c.column} IS NOT NULL AND {c.column} NOT IN "
            f"(SELECT {c.parent_column} FROM {c.parent} WHERE {c.parent_column} IS NOT NULL) GROUP BY {c.column}")


def _violations(c) -> str:
    if c.check_type == "unique":
        count = f"(SELECT count(*) FROM ({_unique(c)}))"
    elif c.check_type == "not_null":
        count = f"(SELECT count(*) FROM {c.relation} WHERE {c.column} IS NULL)"
    elif c.check_type == "accepted_values":
        count = (f"(SELECT count(*) FROM {c.relation} WHERE {c.column} IS NOT NULL "
                 f"AND {c.column} NOT IN ({_values(c.values)}))")
    else:
        count = f"(SELECT coalesce(sum(rows), 0) FROM ({_orphans(c)}))"
    return (f"SELECT '{c.check_type}' AS check_type, '{c.relation}' AS relation, '{c.column}' AS column_name, "
            f"CAST({count} AS BIGINT) AS violations")


def _of_type(check_type: str, render) -> str:
    parts = [render(c) for c in DECLARED_CHECKS if c.check_type == check_type]
    return with_ctes(*MART_CTES, select="\nUNION ALL\n".join(parts))


CHECK_UNIQUE_SQL = _of_type("unique", _unique)
CHECK_NOT_NULL_SQL = _of_type("not_null", _not_null)
CHECK_ACCEPTED_VALUES_SQL = _of_type("accepted_values", _accepted)
CHECK_RELATIONSHIPS_SQL = _of_type("relationships", _orphans)
CHECK_SUITE_SQL = with_ctes(
    *MART_CTES,
    select="SELECT *, violations = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(_violations(c) for c in DECLARED_CHECKS)
    + ")",
)
