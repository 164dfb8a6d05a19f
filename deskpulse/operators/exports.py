"""Operators on raw export rows: repeats, versions and merging later batches.

Rows are compared in full with NULL equal to NULL (grouping semantics), so
"exact repeat" means equal in every column, text compared byte for byte.
Counting repeats is an aggregate, so a row repeated very many times collapses
map-side before the shuffle. Picking latest versions sends each row once, to its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.sources.schemas import TICKETS

RAW_TICKET_COLUMNS = tuple(f.name for f in TICKETS.fields)
# Slots that ticket ids are hashed to. 20 million changed tickets take a seventh of them.
ID_SLOTS = 1 << 27


def dedupe_rows(df: DataFrame, columns: tuple[str, ...] | None = None, count_as: str = "repeat_count") -> DataFrame:
    """One row per distinct row, with how many input rows it stands for."""
    columns = tuple(df.columns) if columns is None else columns
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_as))


def dedupe_ticket_export(raw_tickets: DataFrame) -> DataFrame:
    """Collapse exact repeats of the ticket export; differing versions of an id all stay."""
    return dedupe_rows(raw_tickets.select(*RAW_TICKET_COLUMNS), RAW_TICKET_COLUMNS)


def duplicate_ticket_versions(raw_tickets: DataFrame) -> DataFrame:
    """Ticket ids on more than one row: their row count and distinct versions."""
    distinct_rows = dedupe_ticket_export(raw_tickets)
    return (
        distinct_rows.groupBy("ticket_id")
        .agg(
            F.sum("repeat_count").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_versions"),
        )
        .where(F.col("row_count") > 1)
    )


def latest_versions(rows: DataFrame, key: str = "ticket_id", version: str = "exported_at") -> DataFrame:
    """Per key, the distinct rows with the greatest ``version`` (NULL lowest).

    Equal rows have equal keys, so one shuffle by key serves both the removal of
    repeats and the window. The window only sees distinct versions, a handful per
    ticket however often a row was repeated.
    """
    distinct_rows = rows.repartition(key).distinct()
    newest = F.max(F.col(version)).over(Window.partitionBy(key))
    return (
        distinct_rows.withColumn("_newest", newest)
        .where(F.col(version).eqNullSafe(F.col("_newest")))
        .drop("_newest")
    )


def slots_of(ids: DataFrame) -> DataFrame:
    """The slots that some tickets (column ``_id``) hash to, as bits; at most ``ID_SLOTS / 64`` rows however many they are."""
    slots = ids.where(F.col("_id").isNotNull()).select(F.pmod(F.xxhash64("_id"), F.lit(ID_SLOTS)).alias("_slot"))
    return slots.groupBy(F.floor(F.col("_slot") / 64).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, CAST(_slot % 64 AS INT)))").alias("_bits"))


def in_slots(rows: DataFrame, slots: DataFrame, inside: bool = True) -> DataFrame:
    """The rows whose ticket is in one of the slots, or all others; rows without a ticket id are in none.

    This finds all rows of the tickets that the slots were made from, and a few
    of others, without a shuffle.
    """
    slot = F.pmod(F.xxhash64("ticket_id"), F.lit(ID_SLOTS))
    found = rows.withColumn("_slot", slot).join(F.broadcast(slots), F.floor(F.col("_slot") / 64) == F.col("_word"), "left")
    hit = F.col("ticket_id").isNotNull() & F.coalesce(F.getbit("_bits", (F.col("_slot") % 64).cast("int")) == 1, F.lit(False))
    return found.where(hit if inside else ~hit).select(*rows.columns)


def upsert_ticket_updates(raw_tickets: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Merge update batches into the export: each ticket keeps its latest exported version.

    Ids present in the updates take the distinct update rows with their
    greatest ``exported_at``; other ids keep their distinct export rows with a
    NULL ``exported_at``. The result does not depend on batch order and is
    unchanged by applying the same batches again.
    """
    base = raw_tickets.select(*RAW_TICKET_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("exported_at"))
    updates = raw_updates.select(*RAW_TICKET_COLUMNS, F.col("exported_at").cast("timestamp_ntz"))
    rows = base.unionByName(updates)
    # Most tickets have a single row, which stays as it is. Only the ids are shuffled to tell these tickets from the others.
    repeated = rows.groupBy(F.col("ticket_id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    slots = slots_of(repeated)
    known = F.col("ticket_id").isNotNull()
    several = in_slots(rows, slots).unionByName(rows.where(~known))
    return in_slots(rows.where(known), slots, inside=False).unionByName(latest_versions(several))
