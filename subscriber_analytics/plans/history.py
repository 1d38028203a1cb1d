"""The subscriber master over time: every version of a subscriber with the days it was valid.

The master holds how subscribers started out; later extracts hold dated changes and may arrive in
any order, late or more than once. The history depends on their content alone, so it can be built
anew from all of them at any time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics import functions as fn
from subscriber_analytics.operators.basic import fill_defaults
from subscriber_analytics.operators.dedup import dedup_by_key
from subscriber_analytics.plans.silver import CUSTOMER_DEFAULTS
from subscriber_analytics.sources.feeds import CUSTOMERS

# What a new version is kept for; other columns of the master are not followed.
FOLLOWED = ("plan_id", "is_active", "churn_flag", "device_type", "preferred_channel")


def customer_history(customers: DataFrame, extracts: DataFrame) -> DataFrame:
    """One row per version: ``customer_id``, ``valid_from``, ``valid_to`` (exclusive),
    ``is_current`` and the followed columns.

    ``customers`` is the silver master, valid since the start (``valid_from`` NULL); ``extracts``
    has the raw master's columns and ``effective_date``. Extract rows without a customer or a
    readable date are left out, and of several for one day the one that sorts first counts. A
    version equal to the one before it is no version. A subscriber's periods leave no gap and never
    overlap.
    """
    dated = (extracts.withColumn("valid_from", fn.parse_date("effective_date"))
             .where("customer_id IS NOT NULL AND valid_from IS NOT NULL"))
    order = [*[c for c in CUSTOMERS.column_names if c != "customer_id"], "effective_date"]
    # One row per subscriber and day, so that no subscriber's versions outgrow a task.
    changes = fill_defaults(dedup_by_key(dated, ["customer_id", "valid_from"], order),
                            CUSTOMER_DEFAULTS)
    versions = customers.select("customer_id", F.lit(None).cast("date").alias("valid_from"),
                                *FOLLOWED).union(
        changes.select("customer_id", "valid_from", *FOLLOWED))

    in_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    now = F.struct(*FOLLOWED)

    def same(before: Column) -> Column:
        return reduce(Column.__and__, [before[c].eqNullSafe(F.col(c)) for c in FOLLOWED])

    changed = (versions.withColumn("__before", F.lag(now).over(in_time))
               .where(F.col("__before").isNull() | ~same(F.col("__before"))).drop("__before"))
    following = F.lead("valid_from").over(in_time)
    return changed.select("customer_id", "valid_from", following.alias("valid_to"),
                          following.isNull().alias("is_current"), *FOLLOWED)


def customers_on(history: DataFrame, day: str) -> DataFrame:
    """The version of each subscriber that was valid on a day; those not yet known are absent."""
    on = F.lit(day).cast("date")
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= on))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > on)))
