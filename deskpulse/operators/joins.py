"""Join helpers.

Lookup tables (partners, the label lookup) are broadcast only after their
size has been checked against a row bound; past the bound the join falls back
to a shuffle join, which adaptive execution may still turn into a broadcast
once it has measured the real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int | None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table turns out to be. ``max_rows=None`` means the caller has
    already decided (see ``broadcast_if_small``) and ``df`` is used as given.
    """
    if max_rows is None:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_if_small(tables: dict[str, DataFrame], max_rows: int) -> dict[str, DataFrame]:
    """Check several lookups in one job; hint those with at most ``max_rows`` rows.

    Each table contributes at most ``max_rows + 1`` rows to the count, so the
    job is small whatever the tables' real sizes.
    """
    probes = [df.limit(max_rows + 1).select(F.lit(name).alias("_t")) for name, df in tables.items()]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    counts = {r["_t"]: r["n"] for r in union.groupBy("_t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {
        name: F.broadcast(df) if counts.get(name, 0) <= max_rows else df for name, df in tables.items()
    }


def hot_keys(
    df: DataFrame, key: str, min_share: float, sample_fraction: float = 0.01, max_keys: int = 1000
) -> list:
    """Keys holding at least ``min_share`` of the non-NULL rows, estimated on a seeded sample.

    The estimate only chooses how to join (see ``salted_left_join``); it never
    changes a result. At most ``max_keys`` keys come back to the driver.
    """
    sample = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).sample(
        fraction=sample_fraction, seed=17
    )
    total = sample.agg(F.count(F.lit(1))).scalar()
    counts = sample.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where((F.col("_n") >= total * F.lit(min_share)) & (F.col("_n") >= 2))
    return [r["_k"] for r in hot.orderBy(F.desc("_n")).limit(max_keys).collect()]


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot: list,
    salts: int,
    salt_from: list[str],
) -> DataFrame:
    """Left outer equi-join that spreads the rows of hot keys, and those without a key, over ``salts`` tasks.

    Left rows of a hot key or a NULL one get a salt from a hash of ``salt_from`` columns
    (deterministic, so a retried task salts the same way); right rows of a hot
    key are repeated once per salt. Other keys join on salt 0 as usual. The
    result is exactly the plain left join's.
    """
    if salts <= 1:
        return left.join(right, left[left_key] == right[right_key], "left")
    left_hot = F.col(left_key).isNull() | F.col(left_key).isin(*hot)
    salted_left = left.withColumn(
        "_salt", F.when(left_hot, F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(salts))).otherwise(0)
    )
    right_hot = F.coalesce(F.col(right_key).isin(*hot), F.lit(False))
    salted_right = right.withColumn(
        "_rsalt",
        F.explode(F.when(right_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    cond = (salted_left[left_key] == salted_right[right_key]) & (salted_left._salt == salted_right._rsalt)
    return salted_left.join(salted_right, cond, "left").drop("_salt", "_rsalt")

