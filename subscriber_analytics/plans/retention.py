"""Reports on subscribers who leave and on payments that fail, to keep both from happening.

Days of leaving arrive apart from the customer master, as ``churn_dates``: a customer may have
several (the latest holds) or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics import functions as fn
from subscriber_analytics.operators.ml import train_and_score
from subscriber_analytics.plans.insights import (
    CHURN_CATEGORICAL, CHURN_NUMERIC, customer_activity, features_from_activity, merged_activity,
)
from subscriber_analytics.session import checkpoint_dir


def _with_leave_day(customers: DataFrame, churn_dates: DataFrame) -> DataFrame:
    """Customers with ``leave_day``, NULL unless they are flagged as churned and have a date."""
    latest = churn_dates.groupBy("customer_id").agg(
        F.max(fn.parse_date("churn_date")).alias("__left"))
    return (customers.join(latest, "customer_id", "left")
            .withColumn("leave_day", F.when(F.col("churn_flag") == 1, F.col("__left")))
            .drop("__left"))


def monthly_churn_rate(customers: DataFrame, churn_dates: DataFrame) -> DataFrame:
    """The subscriber base month by month: opening count, joined, left, closing count and the
    percentage of the opening count that left.

    Covers every month from the first leave to the last. Churned subscribers without a leave day,
    and those who left before they joined, are in no month. The running count is taken over one
    row per month.
    """
    base = (_with_leave_day(customers.select("customer_id", "join_date", "churn_flag"),
                            churn_dates)
            .where(F.col("join_date").isNotNull()
                   & F.when(F.col("leave_day").isNull(),
                            F.coalesce(F.col("churn_flag") != 1, F.lit(True)))
                   .otherwise(F.col("leave_day") >= F.col("join_date"))))
    per_pair = base.groupBy(fn.month_start("join_date").alias("join_month"),
                            fn.month_start("leave_day").alias("leave_month")).count()
    joined = per_pair.select(F.col("join_month").alias("month"), F.col("count").alias("joined"),
                             F.lit(0).alias("leavers"))
    left = per_pair.where(F.col("leave_month").isNotNull()).select(
        "leave_month", F.lit(0), "count")
    span = left.agg(F.min("leave_month").alias("first"), F.max("leave_month").alias("last"))
    calendar = span.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))), F.lit(0), F.lit(0))
    monthly = (joined.union(left).union(calendar).groupBy("month")
               .agg(F.sum("joined").alias("joined"), F.sum("leavers").alias("leavers")))
    to_date = Window.orderBy("month")
    counted = monthly.withColumn("closing", F.sum(F.col("joined") - F.col("leavers")).over(to_date))
    opening = F.col("closing") - F.col("joined") + F.col("leavers")
    return (counted.join(F.broadcast(span), F.col("month").between(F.col("first"), F.col("last")))
            .select("month", opening.alias("opening"), "joined", "leavers", "closing")
            .withColumn("churn_rate", fn.percentage("leavers", "opening")).orderBy("month"))


def _months_between(start: str, end: str) -> Column:
    """Calendar months from one date's month to another's."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def complaint_before_churn(customers: DataFrame, churn_dates: DataFrame,
                           complaints: DataFrame) -> DataFrame:
    """Complaints that churned subscribers raised before leaving, per complaint type and months
    before leaving, with the share of all leavers who raised them.

    Complaints are counted per subscriber, type and day before they meet the leavers.
    """
    leavers = (_with_leave_day(customers.select("customer_id", "churn_flag"), churn_dates)
               .where(F.col("leave_day").isNotNull()).select("customer_id", "leave_day"))
    daily = (complaints.where(F.col("complaint_day").isNotNull())
             .groupBy("customer_id", "complaint_type", "complaint_day").count())
    per_leaver = (daily.join(leavers, "customer_id")
                  .where(F.col("complaint_day") <= F.col("leave_day"))
                  .groupBy("complaint_type", "customer_id",
                           _months_between("complaint_day", "leave_day").alias("months_before"))
                  .agg(F.sum("count").alias("count")))
    everyone = leavers.agg(F.count(F.lit(1))).scalar()
    return (per_leaver.groupBy("complaint_type", "months_before")
            .agg(F.sum("count").alias("complaints"), F.count(F.lit(1)).alias("subscribers"))
            .withColumn("leaver_share", fn.ratio("subscribers", everyone)))


def failed_payment_recovery(recharge: DataFrame, days: int = 7) -> DataFrame:
    """How many failed payments the same subscriber makes good within ``days`` days, how soon,
    and how much money stays lost, per channel of the failure.

    Payments are counted per subscriber and day first. Going back in time over a subscriber's days, the
    earliest success seen so far is the next one after a failure, so nothing is joined or copied and
    a subscriber's days are few however many payments were made. Amounts that are not a number are
    left out of the money lost.
    """
    failure = F.col("status") == "FAILED"
    amount, _ = fn.decimal_parts("amount")
    daily = (recharge.where(F.col("recharge_day").isNotNull()
                            & F.col("status").isin("FAILED", "SUCCESS"))
             .groupBy("customer_id", "recharge_day", failure.alias("failure"),
                      F.when(failure, F.col("channel")).alias("channel"))
             .agg(F.count(F.lit(1)).alias("count"), amount.alias("amount")))
    latest_first = Window.partitionBy("customer_id").orderBy(F.desc("recharge_day"))
    next_paid = F.min(F.when(~F.col("failure"), F.col("recharge_day"))).over(latest_first)
    failed = (daily.withColumn("next_paid", next_paid).where("failure")
              .withColumn("paid_day", F.when(F.datediff("next_paid", "recharge_day") <= days,
                                             F.col("next_paid"))))
    lost = F.col("paid_day").isNull()
    waited = F.datediff("paid_day", "recharge_day") * F.col("count")
    return (failed.groupBy("channel")
            .agg(F.sum("count").alias("failed"),
                 F.coalesce(F.sum(F.when(~lost, F.col("count"))), F.lit(0)).alias("recovered"),
                 F.sum(waited).alias("__waited"),
                 F.coalesce(F.sum(F.when(lost, F.col("amount"))).cast("double"), F.lit(0.0))
                 .alias("lost_amount"))
            .select("channel", "failed", "recovered",
                    fn.ratio("recovered", "failed").alias("recovery_rate"),
                    fn.ratio("__waited", "recovered").alias("avg_days_to_recovery"),
                    "lost_amount"))


def churn_early_warning(customers: DataFrame, churn_dates: DataFrame, plans: DataFrame,
                        usage: DataFrame, recharge: DataFrame, complaints: DataFrame,
                        days: int = 90) -> DataFrame:
    """Each subscriber's risk of leaving within ``days`` days after a cut-off day, beside whether
    they did.

    The cut-off is ``days`` before the last day anyone left, so that the outcome is known. The model
    learns from a day as long before it: from what was known then, and from who had left by the
    cut-off. Nothing that happened later has a part in the risk, nor do today's flags for churn and
    activity. Scored are subscribers who had joined and not left by the cut-off; those flagged as
    churned without a leave day are left out. Without any leave day nobody is scored.
    """
    base = _with_leave_day(customers, churn_dates)
    cut_off = base.agg(F.date_sub(F.max("leave_day"), days)).first()[0]
    at = F.lit(cut_off).cast("date")
    before = F.date_sub(at, days)

    schema = ("customer_id bigint, cut_off date, churn_risk double, "
              "left_within_90_days boolean")
    if cut_off is None:
        return customers.sparkSession.createDataFrame([], schema)

    def up_to_cut_off(facts: DataFrame, day: str) -> DataFrame:
        return facts.where(F.col(day) <= at).withColumn("early", F.col(day) <= before)

    # Facts are read once for both days.
    checkpoint_dir(customers.sparkSession)
    activity = [totals.checkpoint() for totals in customer_activity(
        up_to_cut_off(usage, "usage_date"), up_to_cut_off(recharge, "recharge_day"),
        up_to_cut_off(complaints, "complaint_day"), "early")]

    def known_on(day: Column, activity: list[DataFrame]) -> DataFrame:
        """Features of those who had joined, from facts up to the day."""
        return features_from_activity(
            customers.where(F.col("join_date") <= day), plans,
            *[merged_activity(totals, "early") for totals in activity]).drop("churn_flag")

    left = (churn_dates.withColumn("left", fn.parse_date("churn_date")).where(F.col("left") <= at)
            .groupBy("customer_id").agg(F.max("left").alias("left")))
    learned = (known_on(before, [totals.where("early") for totals in activity])
               .join(left, "customer_id", "left")
               .where(F.col("left").isNull() | (F.col("left") > before))
               .select("*", F.col("left").isNotNull().cast("int").alias("leaves"),
                       F.lit(None).cast("boolean").alias("left_later")).drop("left"))
    outcomes = (base.where((F.col("leave_day") > at) | F.col("leave_day").isNull()
                           & (F.coalesce("churn_flag", F.lit(0)) != 1))
                .select("customer_id", F.lit(None).cast("int").alias("leaves"),
                        F.col("leave_day").isNotNull().alias("left_later")))
    rows = learned.unionByName(known_on(at, activity).join(outcomes, "customer_id"))
    # Rows of the earlier day have ``leaves`` and teach; those of the cut-off are scored.
    scores, _ = train_and_score(rows.withColumn("row", F.struct("customer_id", "left_later")),
                                "row", "leaves", CHURN_CATEGORICAL, CHURN_NUMERIC)
    return scores.where("row.left_later IS NOT NULL").select(
        "row.customer_id", at.alias("cut_off"), F.col("score").alias("churn_risk"),
        F.col("row.left_later").alias("left_within_90_days"))


def area_under_roc(scores: DataFrame, score: str, outcome: str) -> DataFrame:
    """One row: the share of all pairs of a true and a false outcome in which the true one has the
    higher ``score``, ties counting half, as ``area_under_roc``; NULL without such pairs.

    Scores are compared in steps of a millionth, so a running sum over few rows is enough.
    """
    steps = scores.groupBy(F.round(score, 6).alias("step")).agg(
        F.count_if(outcome).cast("double").alias("good"),
        F.count_if(~F.col(outcome)).cast("double").alias("bad"))
    below = F.sum("bad").over(Window.orderBy("step")) - F.col("bad") / 2
    return steps.withColumn("won", F.col("good") * below).agg(F.try_divide(
        F.sum("won"), F.sum("good") * F.sum("bad")).alias("area_under_roc"))
