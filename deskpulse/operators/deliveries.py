"""Checks of delivered exports: files against the help desk's list, and the shape of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = ["ticket_id", "exported_at"]


def missing_versions(manifest: DataFrame, updates: DataFrame) -> DataFrame:
    """Listed ticket versions that never arrived, with their batch.

    ``is_stale`` tells whether no later version of the ticket arrived either, so
    that the merged export shows an old state.
    """
    listed = manifest.select("batch_id", *VERSION).distinct()
    missing = listed.join(updates.select(*VERSION).distinct(), VERSION, "left_anti")
    newest = updates.groupBy("ticket_id").agg(F.max("exported_at").alias("_newest"))
    stale = F.col("_newest").isNull() | (F.col("_newest") < F.col("exported_at"))
    return missing.join(newest, "ticket_id", "left").select("batch_id", *VERSION, stale.alias("is_stale"))


def audit_batches(manifest: DataFrame, updates: DataFrame, missing: DataFrame) -> DataFrame:
    """Per export file the listed and missing versions and the tickets out of date because of it.

    One more row, without a batch, counts the versions that arrived unlisted.
    """
    none = F.lit(0).cast("long")
    listed = manifest.select("batch_id", *VERSION).distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("listed_versions"))
    lost = missing.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("missing_versions"), F.count_distinct(F.when(F.col("is_stale"), F.col("ticket_id"))).alias("stale_tickets")
    )
    files = listed.join(lost, "batch_id", "left").select(
        "batch_id", "listed_versions", *(F.coalesce(c, none).alias(c) for c in ("missing_versions", "stale_tickets")), none.alias("unlisted_versions")
    )
    unlisted = updates.select(*VERSION).distinct().join(manifest.select(*VERSION), VERSION, "left_anti").agg(F.count(F.lit(1)).alias("_n"))
    rest = unlisted.select(F.lit(None).cast("long").alias("batch_id"), *[none.alias(c) for c in files.columns[1:4]], F.col("_n").alias("unlisted_versions"))
    return files.unionByName(rest)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: gaps, spelling variants, numbers kept as text, and the most frequent value.

    Rows are first counted per column and value, so a value that dominates a
    column is summed up inside each task.
    """
    return reduce(DataFrame.unionByName, (_profile(df, name) for name, df in tables.items()))


def _profile(df: DataFrame, relation: str) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}

    def entry(name: str) -> Column:
        # Adding zero makes the two zeros of floating point one value.
        is_float = isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))
        value = F.col(name) + F.lit(0.0) if is_float else F.col(name)
        return F.struct(F.lit(name).alias("column_name"), F.lit(name in texts).alias("is_text"), value.cast("string").alias("value"))

    entries = df.select(F.inline(F.array(*map(entry, df.columns))))
    trimmed = F.trim("value")
    counted = entries.groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    spelled = F.when(F.col("is_text"), F.lower(trimmed)).otherwise(F.col("value"))
    # Blank and number are alike for all spellings of a value.
    variants = counted.groupBy("column_name", "is_text", spelled.alias("value")).agg(
        F.sum("n").alias("n"), F.count("value").alias("spellings"), F.max("n").alias("most")
    )
    of_text = lambda test: F.coalesce(F.sum(F.when(F.col("is_text") & test, F.col("n"))), F.lit(0))
    figures = variants.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        of_text(F.col("value") == "").alias("blank_texts"),
        of_text(F.col("value").rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")).alias("number_texts"),
        F.sum("spellings").alias("distinct_values"),
        F.count("value").alias("distinct_normalised"),
        F.max(F.when(F.col("value").isNotNull(), F.col("most"))).alias("most_rows"),
    )
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures.columns[1:]]
    return columns.join(figures, "column_name", "left").select(F.lit(relation).alias("relation"), "column_name", *counts)
