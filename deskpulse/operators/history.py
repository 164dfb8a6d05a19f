"""Every version of every ticket with the time it was valid.

A ticket's *state* at one export time is its set of distinct rows then. States are
compared row by row: each row knows whether the state just before had it too, so
no set of rows is ever gathered, however many rows a ticket has.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.exports import RAW_TICKET_COLUMNS


def ticket_version_history(raw_tickets: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """The raw rows of each state that differs from the one before it, with ``valid_from`` and ``valid_to``.

    The export's own rows are a ticket's first state and have no ``valid_from``;
    the current state has no ``valid_to``. The result depends neither on the
    order of the update batches nor on how often they are given.
    """
    base = raw_tickets.select(*RAW_TICKET_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    updates = raw_updates.select(*RAW_TICKET_COLUMNS, F.col("exported_at").cast("timestamp_ntz").alias("valid_from"))
    rows = base.unionByName(updates).distinct()

    ticket = Window.partitionBy("ticket_id")
    by_time = ticket.orderBy(F.asc_nulls_first("valid_from"))
    numbered = rows.withColumn("_state", F.dense_rank().over(by_time))
    by_state = ticket.orderBy("_state")
    earlier = F.lag("_state").over(Window.partitionBy(*RAW_TICKET_COLUMNS).orderBy("_state"))
    compared = numbered.withColumn("_kept", F.coalesce(earlier == F.col("_state") - 1, F.lit(False)))
    sized = compared.withColumns({
        "_rows": F.count(F.lit(1)).over(by_state.rangeBetween(0, 0)),
        "_rows_before": F.count(F.lit(1)).over(by_state.rangeBetween(-1, -1)),
        "_rows_kept": F.count_if("_kept").over(by_state.rangeBetween(0, 0)),
    })
    same = (F.col("_rows") == F.col("_rows_kept")) & (F.col("_rows") == F.col("_rows_before"))
    changed = sized.where((F.col("_state") == 1) | ~same)
    following = F.min("valid_from").over(by_state.rangeBetween(1, Window.unboundedFollowing))
    return changed.withColumn("valid_to", following).select(*RAW_TICKET_COLUMNS, "valid_from", "valid_to")


def tickets_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The raw ticket rows that were current at a moment."""
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*RAW_TICKET_COLUMNS)
