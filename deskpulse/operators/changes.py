"""What a rebuild changes in a dimension, key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension_changes(
    before: DataFrame, after: DataFrame, key: str, tracked: tuple[str, ...]
) -> DataFrame:
    """Keys whose set of rows differs between ``before`` and ``after``.

    ``change`` is 'added' (only after), 'removed' (only before) or 'changed';
    for each column in ``tracked`` the old and new values are given (NULL where
    the key is absent). Keys compare NULL-safely, so a NULL key is one value.
    """
    sides = {"old": before, "new": after}
    marked = [df.select(*before.columns, *[F.lit(s == side).alias(f"_{s}") for s in sides]) for side, df in sides.items()]
    # Equal rows have equal keys, so one shuffle by key serves both groupings.
    rows = marked[0].unionByName(marked[1]).repartition(key).groupBy(*before.columns).agg(*[F.max(f"_{s}").alias(f"_{s}") for s in sides])
    keys = rows.groupBy(key).agg(
        F.max(F.col("_old") != F.col("_new")).alias("_differs"),
        *[F.max(f"_{s}").alias(f"_{s}") for s in sides],
        *[F.max(F.when(F.col(f"_{s}"), F.col(c))).alias(f"{s}_{c}") for c in tracked for s in sides],
    )
    change = F.when(~F.col("_old"), F.lit("added")).when(~F.col("_new"), F.lit("removed")).otherwise(F.lit("changed"))
    return keys.where("_differs").select(key, change.alias("change"), *[f"{s}_{c}" for c in tracked for s in sides])
