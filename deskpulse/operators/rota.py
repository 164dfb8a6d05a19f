"""How many requesters wait for support in each hour of the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import day_of_week_sunday0, hours_between, normalise


def waits(messages: DataFrame) -> DataFrame:
    """Each wait of a requester: from the first unanswered message to the first reply after it.

    A message is answered by its ticket's earliest reply not before it; messages
    with the same answer are one wait. Unanswered messages form none.
    """
    kind = normalise("kind")
    rows = messages.where(kind.isin("request", "follow_up", "reply")).select("ticket_id", "sent_at", (kind == "reply").alias("_reply")).distinct()
    onwards = Window.partitionBy("ticket_id").orderBy("sent_at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    answered = rows.withColumn("answered_at", F.min(F.when(F.col("_reply"), F.col("sent_at"))).over(onwards))
    asked = answered.where(~F.col("_reply") & F.col("answered_at").isNotNull())
    return asked.groupBy("ticket_id", "answered_at").agg(F.min("sent_at").alias("started_at"))


def _full_hour_from(ts: Column) -> Column:
    """Number of the first full hour at or after a time, counted from 1970."""
    exact = (F.minute(ts) == 0) & (F.extract(F.lit("SECOND"), ts) == 0)
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts) + F.when(exact, 0).otherwise(1)


def rota_load(waits: DataFrame) -> DataFrame:
    """For each hour of the week: waits that start, their mean length, and the mean number open at the full hour.

    The last one is taken over all dates from the first start to the last answer.
    Waits are turned into changes at full hours, so a long wait costs no more than
    a short one, and only the calendar's hours are summed up in order.
    """
    spark = waits.sparkSession
    slots = spark.range(168).select((F.floor(F.col("id") / 24)).cast("int").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("hour_of_day"))
    start = F.col("started_at")
    started = waits.groupBy(day_of_week_sunday0(start).alias("day_of_week"), F.hour(start).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("waits_started"), F.avg(hours_between(start, F.col("answered_at"))).alias("mean_wait_hours")
    )
    steps = F.array(F.struct(_full_hour_from(start).alias("hour"), F.lit(1).alias("step")), F.struct(_full_hour_from(F.col("answered_at")).alias("hour"), F.lit(-1).alias("step")))
    changes = waits.select(F.inline(steps)).groupBy("hour").agg(F.sum("step").alias("step"))
    span = waits.agg(F.min(F.to_date("started_at")).alias("first"), F.max(F.to_date("answered_at")).alias("last")).where("first IS NOT NULL")
    hours = span.select(F.explode(F.sequence(F.unix_date("first") * 24, F.unix_date("last") * 24 + 23)).alias("hour"))
    level = F.sum(F.coalesce("step", F.lit(0))).over(Window.orderBy("hour"))
    line = hours.join(changes, "hour", "left").select("hour", level.alias("level"))
    date = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    waiting = line.groupBy(day_of_week_sunday0(date).alias("day_of_week"), (F.col("hour") % 24).cast("int").alias("hour_of_day")).agg(F.avg("level").alias("mean_waiting"))
    slot = ["day_of_week", "hour_of_day"]
    return slots.join(started, slot, "left").join(waiting, slot, "left").select(*slot, F.coalesce("waits_started", F.lit(0)).alias("waits_started"), "mean_wait_hours", "mean_waiting")
