"""How likely each investor is to raise a ticket in the next thirty days.

An investor's past is cut into periods of that length back from the day the
estimate is for. Each past period is an example of what follows which history:
investors with the same recent and yearly ticket counts are pooled, and their share
that wrote in the following period is the estimate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 30
# Past periods to learn from, and periods of history that count for each.
EXAMPLES, HISTORY = 6, 12
# Examples by which a small pool is drawn towards the share of all investors with as many tickets in the year.
SHARED_WEIGHT = 50.0


def _size(count: Column, highest: int) -> Column:
    """Counts pooled by doubling: 0, 1, 2-3, 4-7, up to a highest class."""
    return F.when(count > 0, F.least(F.floor(F.log2(count)) + 1, F.lit(highest))).otherwise(0).cast("int")


def contact_risk(fct: DataFrame, staged_investors: DataFrame, start: date, tested: bool) -> DataFrame:
    """One row per investor: ``period_start``, whether they ``raised`` a ticket then, and the ``risk`` beforehand.

    The estimate only knows tickets created before ``start``. Without ``tested``,
    ``raised`` is NULL.
    """
    ago = F.datediff(F.lit(start), F.to_date("created_at"))  # positive before the start
    number = F.when(ago > 0, F.floor((ago - 1) / PERIOD_DAYS)).when(ago > -PERIOD_DAYS, F.lit(-1))
    recent = fct.where(F.col("investor_id").isNotNull() & (number < EXAMPLES + HISTORY)).select("investor_id", number.alias("n"))
    counts = [F.count_if(F.col("n") == n).alias(f"p{n}") for n in range(EXAMPLES + HISTORY)]
    per_investor = recent.groupBy("investor_id").agg(F.count_if(F.col("n") == -1).alias("coming"), *counts)
    people = staged_investors.select("investor_id").join(per_investor, "investor_id", "left").na.fill(0)

    def example(k: int) -> Column:
        """The history ``k`` periods ago, and whether a ticket followed it."""
        year = sum((F.col(f"p{n}") for n in range(k, k + HISTORY)), F.lit(0))
        quarter = sum((F.col(f"p{n}") for n in range(k, k + 3)), F.lit(0))
        followed = F.col(f"p{k - 1}") > 0 if k else F.lit(None).cast("boolean")
        return F.struct(F.lit(k).alias("k"), _size(year, 9).alias("year"), _size(quarter, 7).alias("quarter"), followed.alias("followed"))

    cases = people.select("investor_id", (F.col("coming") > 0).alias("raised"), F.inline(F.array(*map(example, range(EXAMPLES + 1)))))
    # A row for each pair of classes, however many investors there are.
    pools = cases.where("k > 0").groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("n"), F.count_if("followed").alias("yes"))
    years = pools.groupBy("year").agg((F.sum("yes") / F.sum("n")).alias("share"))
    risks = pools.join(years, "year").select("year", "quarter", ((F.col("yes") + SHARED_WEIGHT * F.col("share")) / (F.col("n") + SHARED_WEIGHT)).alias("risk"))
    overall = F.coalesce(pools.agg(F.sum("yes") / F.sum("n")).scalar(), F.lit(0.0))
    now = cases.where("k = 0").join(F.broadcast(risks), ["year", "quarter"], "left")
    raised = F.col("raised") if tested else F.lit(None).cast("boolean")
    return now.select("investor_id", F.lit(start).alias("period_start"), raised.alias("raised"), F.coalesce("risk", overall).cast("double").alias("risk"))
