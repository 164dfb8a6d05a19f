"""Exact medians of large groups, found by counting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, keys: tuple[str, ...], value: str, width: float, alias: str) -> DataFrame:
    """Per group of ``keys`` (NULL is a key too) the exact median of a numeric column without its NULLs.

    Values are counted in bins of ``width`` first. Only the one or two bins that
    hold the middle are looked into, so no task sees all values of a group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_bin", F.floor(F.col("_v") / width))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = counts.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_size")).withColumns({
        "_before": F.coalesce(F.sum("_size").over(upto), F.lit(0)), "_total": F.sum("_size").over(group)
    })
    # The two middle ranks; the same one for an odd number of values.
    bins = bins.withColumns({"_low": F.expr("(_total + 1) div 2"), "_high": F.expr("_total div 2 + 1")})
    middle = bins.where((F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_size") >= F.col("_low")))
    middle = middle.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), F.col("_bin").alias("_b"), "_before", "_low", "_high")
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)), F.col("_bin") == F.col("_b"))
    within = Window.partitionBy(*keys, "_bin").orderBy("_v")
    ranked = counts.join(middle, same).withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
    holds = lambda rank: F.max(F.when((F.col(rank) <= F.col("_upto")) & (F.col(rank) > F.col("_upto") - F.col("_n")), F.col("_v")))
    return ranked.groupBy(*keys).agg(((holds("_low") + holds("_high")) / 2).alias(alias))
