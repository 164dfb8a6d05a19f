"""Data checks that return their violations as DataFrames; empty means pass.

* ``unique``: non-NULL values occurring on more than one row;
* ``not_null``: NULL rows (empty text is not NULL);
* ``accepted_values``: non-NULL values outside a list (NULL passes);
* ``relationships``: non-NULL foreign keys with no parent (exact comparison).

``run_checks`` evaluates a declared suite and returns one summary row per
check, passing or not. Checks never stop a build; callers decide what a
failure means.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import serial_to_date
from deskpulse.sources.schemas import SERIAL_COLUMNS

def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_violations(df: DataFrame, relation: str, column: str) -> DataFrame:
    """Values of ``column`` that occur on more than one row, with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias("_v"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            F.col("_v").cast("string").alias("value"),
            "occurrences",
        )
    )


def null_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with its NULL row count, from a single pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                      for i, c in enumerate(columns)])
        ).alias("_s")
    )
    return stacked.select(
        F.lit(relation).alias("relation"),
        F.col("_s.column_name").alias("column_name"),
        F.col("_s.null_rows").cast("long").alias("null_rows"),
    )


def not_null_violations(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """Columns holding at least one NULL, with the NULL row count."""
    return null_counts(df, relation, columns).where(F.col("null_rows") > 0)


def accepted_values_violations(df: DataFrame, relation: str, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (compared exactly), with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.alias("_v"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            F.col("_v").cast("string").alias("value"),
            "rows",
        )
    )


def relationship_violations(
    child: DataFrame, relation: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Non-NULL keys of ``child`` with no equal ``parent_column`` value, with child row counts."""
    c = F.col(column)
    keys = child.where(c.isNotNull()).groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_column).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    orphans = keys.join(parents, keys._v == parents._p, "left_anti")
    return orphans.select(
        F.lit(relation).alias("relation"),
        F.lit(column).alias("column_name"),
        F.col("_v").cast("string").alias("value"),
        "rows",
    )


@dataclass(frozen=True)
class Check:
    """One declared check on ``relation.column``."""

    check_type: str
    relation: str
    column: str
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str | None = None


def _violation_count(check: Check, relations: Mapping[str, DataFrame]) -> DataFrame:
    df = relations[check.relation]
    if check.check_type == "unique":
        v = unique_violations(df, check.relation, check.column).agg(F.count(F.lit(1)).alias("violations"))
    elif check.check_type == "not_null":
        v = df.agg(F.count_if(F.col(check.column).isNull()).alias("violations"))
    elif check.check_type == "accepted_values":
        c = F.col(check.column)
        v = df.agg(F.count_if(c.isNotNull() & ~c.isin(*check.values)).alias("violations"))
    elif check.check_type == "relationships":
        v = relationship_violations(
            df, check.relation, check.column, relations[check.parent], check.parent_column
        ).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))
    else:
        raise ValueError(f"unknown check type {check.check_type!r}")
    return v.select(
        F.lit(check.check_type).alias("check_type"),
        F.lit(check.relation).alias("relation"),
        F.lit(check.column).alias("column_name"),
        F.col("violations").cast("long").alias("violations"),
    )


def _column_check_counts(checks: Sequence[Check], df: DataFrame, relation: str) -> DataFrame:
    """Violation counts of a relation's not-null and allowed-value checks, in one pass."""
    aggs = []
    for i, c in enumerate(checks):
        col = F.col(c.column)
        bad = col.isNull() if c.check_type == "not_null" else col.isNotNull() & ~col.isin(*c.values)
        aggs.append(F.count_if(bad).alias(f"_v{i}"))
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c.check_type).alias("check_type"),
            F.lit(c.column).alias("column_name"),
            F.col(f"_v{i}").cast("long").alias("violations"),
        )
        for i, c in enumerate(checks)
    ])
    return counts.select(F.explode(rows).alias("_c")).select(
        F.col("_c.check_type").alias("check_type"),
        F.lit(relation).alias("relation"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.violations").alias("violations"),
    )


def run_checks(checks: Sequence[Check], relations: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: its violation count and whether it passed.

    Not-null and allowed-value checks of one relation share a single
    aggregate pass; unique and relationship checks each group their column.
    Every check yields exactly one row even when nothing is wrong.
    """
    frames = []
    per_relation: dict[str, list[Check]] = {}
    for c in checks:
        if c.check_type in ("not_null", "accepted_values"):
            per_relation.setdefault(c.relation, []).append(c)
        else:
            frames.append(_violation_count(c, relations))
    frames += [_column_check_counts(cs, relations[r], r) for r, cs in per_relation.items()]
    return _union(frames).withColumn("passed", F.col("violations") == F.lit(0))


def violations_of_type(checks: Sequence[Check], relations: Mapping[str, DataFrame], check_type: str) -> DataFrame:
    """The detailed violation rows of every check of one type."""
    selected = [c for c in checks if c.check_type == check_type]
    builders: dict[str, Callable[[Check], DataFrame]] = {
        "unique": lambda c: unique_violations(relations[c.relation], c.relation, c.column),
        "accepted_values": lambda c: accepted_values_violations(
            relations[c.relation], c.relation, c.column, c.values
        ),
        "relationships": lambda c: relationship_violations(
            relations[c.relation], c.relation, c.column, relations[c.parent], c.parent_column
        ),
    }
    if check_type == "not_null":
        by_relation: dict[str, list[str]] = {}
        for c in selected:
            by_relation.setdefault(c.relation, []).append(c.column)
        return _union([not_null_violations(relations[r], r, cols) for r, cols in by_relation.items()])
    return _union([builders[check_type](c) for c in selected])


def rejected_serials(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per serial-date column of some raw exports, the values that are filled but no date and so become NULL.

    One pass over these columns of each export; columns without such values are listed with 0.
    """

    def rejected(column: str) -> Column:
        filled = F.trim(F.col(column).cast("string")) != ""
        return F.struct(F.lit(column).alias("column_name"), F.count_if(filled & serial_to_date(column).isNull()).alias("rejected_values"))

    return _union([
        df.agg(F.array(*map(rejected, SERIAL_COLUMNS[name])).alias("_each")).select(F.lit(name).alias("relation"), F.inline("_each"))
        for name, df in raw.items()
    ])


class InvalidLookupError(ValueError):
    """Raised when the label lookup has a NULL value or a repeated label."""


def require_valid_lookup(lookup: DataFrame, key: str = "partner_label_normalised") -> None:
    """Raise when the lookup's key repeats or any column is NULL.

    Both tests run in one aggregation over the lookup.
    """
    cols = lookup.columns
    row = lookup.agg(
        (F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("repeats"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    ).first()
    problems = []
    if row["repeats"]:
        problems.append(f"{row['repeats']} repeated {key} rows")
    problems += [f"{row[c]} NULL {c}" for c in cols if row[c]]
    if problems:
        raise InvalidLookupError("label lookup is not usable: " + ", ".join(problems))


def quarantine_reasons(staged_tickets: DataFrame, statuses: Sequence[str], priorities: Sequence[str]) -> DataFrame:
    """Staged tickets with an array of the rules each fails, in rule order.

    The duplicate test counts ids with a grouped aggregate joined back, so a
    heavily repeated id is combined map-side rather than gathered in one task.
    """
    dup_ids = (
        staged_tickets.where(F.col("ticket_id").isNotNull())
        .groupBy(F.col("ticket_id").alias("_dup_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_dup_id")
    )
    flagged = staged_tickets.join(dup_ids, staged_tickets.ticket_id == dup_ids._dup_id, "left")
    status, priority = F.col("status"), F.col("priority")
    rules = [
        ("duplicate_ticket_id", F.col("_dup_id").isNotNull()),
        ("null_ticket_id", F.col("ticket_id").isNull()),
        ("null_email", F.col("requester_email").isNull()),
        ("bad_status", status.isNotNull() & ~status.isin(*statuses)),
        ("bad_priority", priority.isNotNull() & ~priority.isin(*priorities)),
    ]
    reasons = F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in rules]), lambda r: r.isNotNull()
    )
    return flagged.withColumn("reasons", reasons).drop("_dup_id")
