"""Subscriber analytics beyond the dashboard: profiles, cohorts, rankings and trends.

Facts are summarised per customer (or per customer and month) before they meet the customer
master, so each join handles at most one row per customer instead of every session; partial
aggregation in each task absorbs hot accounts before the shuffle. Top lists aggregate first
and attach names to the few surviving rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics import functions as fn
from subscriber_analytics.operators.joins import lookup_join, salted_lookup_join
from subscriber_analytics.operators.ranking import previous_in_group, rank_within_groups
from subscriber_analytics.operators.topk import top_k, top_k_per_group
from subscriber_analytics.plans.gold import successful_recharges
from subscriber_analytics.session import checkpoint_dir


def _count() -> F.Column:
    return F.count(F.lit(1))


def customer_360(customers: DataFrame, plans: DataFrame, usage: DataFrame,
                 recharge: DataFrame, complaints: DataFrame,
                 plans_broadcast: bool | int = True) -> DataFrame:
    """One profile row per subscriber: plan, sessions, data, paid revenue and complaints.

    Each fact is summarised on its own per customer first, so nothing is counted twice;
    facts of customers absent from the master are dropped by the left joins.
    """
    sessions = usage.groupBy("customer_id").agg(
        _count().alias("sessions"), fn.sum_hundredths("data_used_gb").alias("total_data_gb"),
        F.max("usage_date").alias("last_usage_date"))
    paid = successful_recharges(recharge).groupBy("customer_id").agg(
        _count().alias("recharges"), fn.exact_sum("net_revenue").alias("net_revenue"),
        F.max("recharge_day").alias("last_recharge_day"))
    tickets = complaints.groupBy("customer_id").agg(_count().alias("complaints"))
    df = lookup_join(customers.select("customer_id", "plan_id", "customer_status"), plans,
                     "plan_id", ["plan_name"], broadcast_rows=plans_broadcast)
    df = lookup_join(df, sessions, "customer_id")
    df = lookup_join(df, paid, "customer_id")
    df = lookup_join(df, tickets, "customer_id")
    return df.select(
        "customer_id", "plan_name", "customer_status",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("total_data_gb", F.lit(0.0)).alias("total_data_gb"),
        "last_usage_date",
        F.coalesce("recharges", F.lit(0)).cast("bigint").alias("recharges"),
        F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue"),
        "last_recharge_day",
        F.coalesce("complaints", F.lit(0)).cast("bigint").alias("complaints"))


def monthly_active_customers(usage: DataFrame) -> DataFrame:
    """Distinct subscribers with a session, sessions and data, per calendar month."""
    return (usage.where(F.col("usage_date").isNotNull())
            .groupBy(fn.month_start("usage_date").alias("month"))
            .agg(F.countDistinct("customer_id").alias("active_customers"),
                 _count().alias("sessions"),
                 fn.sum_hundredths("data_used_gb").alias("total_data_gb"))
            .orderBy("month"))


def arpu_by_plan_month(revenue: DataFrame) -> DataFrame:
    """Net revenue per paying subscriber, per plan name and month."""
    return (revenue.where(F.col("recharge_day").isNotNull())
            .groupBy("plan_name", fn.month_start("recharge_day").alias("month"))
            .agg(fn.exact_sum("net_revenue").alias("revenue"),
                 F.countDistinct("customer_id").alias("paying_customers"))
            .withColumn("arpu", F.col("revenue") / F.col("paying_customers")))


def revenue_rollup_plan_type_month(revenue: DataFrame) -> DataFrame:
    """Net revenue by plan type and month, with plan-type subtotals and a grand total."""
    rolled = (revenue.withColumn("month", fn.month_start("recharge_day"))
              .rollup("plan_type", "month")
              .agg(F.grouping_id().alias("gid"), fn.exact_sum("net_revenue").alias("revenue"),
                   _count().alias("recharges")))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "plan_type", "month", "revenue",
                         "recharges")


def revenue_cube_channel_plan_type(revenue: DataFrame) -> DataFrame:
    """Net revenue for every combination of channel and plan type, with all subtotals."""
    cubed = (revenue.cube("channel", "plan_type")
             .agg(F.grouping_id().alias("gid"), fn.exact_sum("net_revenue").alias("revenue"),
                  _count().alias("recharges")))
    label = fn.lookup("gid", {0: "both", 1: "channel", 2: "plan_type"}, "total")
    return cubed.select(label.alias("grouping"), "channel", "plan_type", "revenue",
                        "recharges")


def recharge_success_rate_by_channel(recharge: DataFrame) -> DataFrame:
    """Share of valid recharge attempts that succeed, per payment channel."""
    return (recharge.groupBy("channel")
            .agg(_count().alias("attempts"),
                 F.count_if(F.col("status") == "SUCCESS").alias("successful"))
            .withColumn("success_rate", fn.ratio("successful", "attempts")))


def plan_mismatch_report(usage: DataFrame, recharge: DataFrame, customers: DataFrame,
                         hot_usage: DataFrame | None = None,
                         hot_recharge: DataFrame | None = None) -> DataFrame:
    """Sessions and payments billed on a plan other than the subscriber's current plan.

    Facts meet the customer master row by row; ``hot_usage`` and ``hot_recharge`` list the
    accounts whose rows are salted across tasks.
    """
    current = customers.select("customer_id", F.col("plan_id").alias("current_plan_id"))
    hot_of = {"usage": hot_usage, "recharge": hot_recharge}

    def mismatches(fact: DataFrame, name: str, id_col: str) -> DataFrame:
        slim = fact.select(id_col, "customer_id", "plan_id")
        if hot_of[name] is None:
            joined = slim.join(current, "customer_id")
        else:
            joined = salted_lookup_join(slim, current, "customer_id", ["current_plan_id"],
                                        hot_of[name], how="inner")
        return (joined.where(F.col("plan_id").isNotNull()
                             & F.col("current_plan_id").isNotNull()
                             & (F.col("plan_id") != F.col("current_plan_id")))
                .select(F.lit(name).alias("fact"), F.col(id_col).alias("fact_id"),
                        "customer_id", F.col("plan_id").alias("fact_plan_id"),
                        "current_plan_id"))

    return (mismatches(usage, "usage", "usage_id")
            .unionByName(mismatches(recharge, "recharge", "recharge_id")))


def orphan_fact_report(usage: DataFrame, recharge: DataFrame, complaints: DataFrame,
                       customers: DataFrame, plans: DataFrame,
                       plans_broadcast: bool = True) -> DataFrame:
    """Clean fact rows pointing to unknown customers or unknown plans, five rows.

    Fact rows are counted per key first, so the anti-joins see one row per key and a hot
    account costs one row.
    """
    known_customers = customers.select("customer_id")
    known_plans = plans.select("plan_id")
    if plans_broadcast:
        known_plans = F.broadcast(known_plans)

    def missing(fact: DataFrame, id_col: str, known: DataFrame) -> DataFrame:
        per_key = fact.groupBy(id_col).agg(_count().alias("__n"))
        return per_key.join(known, id_col, "left_anti")

    def count_rows(lost: DataFrame, fact: str, kind: str, id_col: str) -> DataFrame:
        totals = lost.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
                          F.count(id_col).alias("distinct_ids"))
        return totals.select(F.lit(fact).alias("fact"), F.lit(kind).alias("kind"), "rows",
                             "distinct_ids")

    parts = []
    for name, fact in (("usage", usage), ("recharge", recharge), ("complaints", complaints)):
        parts.append(count_rows(missing(fact, "customer_id", known_customers), name,
                                "unknown_customer", "customer_id"))
        if name != "complaints":
            parts.append(count_rows(missing(fact, "plan_id", known_plans), name,
                                    "unknown_plan", "plan_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_revenue_customers(recharge: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k subscribers with the most net revenue from successful recharges.

    Revenue is summed per customer first; names are attached to the k winners only.
    """
    per_customer = (successful_recharges(recharge).groupBy("customer_id")
                    .agg(fn.exact_sum("net_revenue").alias("revenue"), _count().alias("recharges")))
    best = top_k(per_customer, "revenue", k, ties=["customer_id"])
    named = lookup_join(best, customers, "customer_id", ["first_name", "last_name"])
    return (named.select("customer_id", "first_name", "last_name", "revenue", "recharges")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()))


def top_data_users_by_network(usage: DataFrame, k: int = 3) -> DataFrame:
    """The k heaviest data users within each network type."""
    per_customer = (usage.groupBy("network_type", "customer_id")
                    .agg(fn.sum_hundredths("data_used_gb").alias("total_data_gb")))
    ranked = top_k_per_group(per_customer, ["network_type"], "total_data_gb", k,
                             ties=["customer_id"], rank_col="rank_in_network")
    return ranked.select("network_type", "customer_id", "total_data_gb",
                         F.col("rank_in_network").cast("int"))


def customer_data_rank_in_plan(usage: DataFrame, customers: DataFrame,
                               checkpoint: bool = True) -> DataFrame:
    """Rank every subscriber with sessions by total data within their current plan.

    Equal totals share a rank; the ranking is split by value range across tasks, so a plan
    holding a large share of all customers is ranked in parallel.
    """
    totals = (usage.groupBy("customer_id")
              .agg(fn.sum_hundredths("data_used_gb").alias("total_data_gb")))
    per_customer = totals.join(customers.select("customer_id", "plan_id"), "customer_id")
    ranked = rank_within_groups(per_customer, "plan_id", "total_data_gb",
                                rank_col="rank_in_plan", size_col="plan_customers",
                                checkpoint=checkpoint)
    return ranked.select("customer_id", "plan_id", "total_data_gb",
                         F.col("rank_in_plan").cast("int"),
                         F.col("plan_customers").cast("bigint"))


def _monthly_revenue(revenue: DataFrame) -> DataFrame:
    total, has_nan = fn.decimal_parts("net_revenue")
    return (revenue.where(F.col("recharge_day").isNotNull())
            .groupBy(fn.month_start("recharge_day").alias("month"))
            .agg(total.alias("__exact"), has_nan.alias("__nan"))
            .withColumn("revenue", fn.decimal_total("__exact", "__nan")))


def cumulative_monthly_revenue(revenue: DataFrame) -> DataFrame:
    """Net revenue per month with the running total from the first month.

    The running sum runs over the exact monthly totals, one row per month present, so the
    window holds only as many rows as there are months.
    """
    monthly = _monthly_revenue(revenue)
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = fn.decimal_total(F.sum("__exact").over(w), F.max("__nan").over(w))
    return (monthly.select("month", "revenue", running.alias("cumulative_revenue"))
            .orderBy("month"))


def revenue_month_over_month(revenue: DataFrame) -> DataFrame:
    """Monthly net revenue against the immediately preceding calendar month."""
    monthly = _monthly_revenue(revenue).select("month", "revenue")
    previous = monthly.select(F.add_months("month", 1).alias("month"),
                              F.col("revenue").alias("previous_revenue"))
    joined = monthly.join(previous, "month", "left")
    growth = F.when(F.col("previous_revenue") != 0,
                    F.lit(100.0) * (F.col("revenue") - F.col("previous_revenue"))
                    / F.col("previous_revenue"))
    return (joined.select("month", "revenue", "previous_revenue", growth.alias("growth_pct"))
            .orderBy("month"))


def recharge_interval_stats(recharge: DataFrame) -> DataFrame:
    """How often each subscriber pays: count, first and last day and the mean gap in days."""
    stats = (successful_recharges(recharge).where(F.col("recharge_day").isNotNull())
             .groupBy("customer_id")
             .agg(_count().alias("recharges"), F.min("recharge_day").alias("first_day"),
                  F.max("recharge_day").alias("last_day"))
             .where(F.col("recharges") >= 2))
    gap = F.datediff("last_day", "first_day") / (F.col("recharges") - 1)
    return stats.withColumn("avg_gap_days", gap.cast("double"))


def _churn_rate_by(df: DataFrame, group_col: str) -> DataFrame:
    return (df.groupBy(group_col)
            .agg(_count().alias("customers"), F.sum("churn_flag").alias("churned"))
            .withColumn("churn_rate", fn.percentage("churned", "customers")))


def churn_by_complaint_count(churn: DataFrame, complaints: DataFrame) -> DataFrame:
    """Churn rate of subscribers grouped by how many complaints they raised."""
    counts = complaints.groupBy("customer_id").agg(_count().alias("n_complaints"))
    df = lookup_join(churn.select("customer_id", "churn_flag"), counts, "customer_id")
    df = df.withColumn("complaint_band",
                       fn.complaint_band(F.coalesce("n_complaints", F.lit(0))))
    return _churn_rate_by(df, "complaint_band")


def churn_by_usage_segment(churn: DataFrame, usage: DataFrame) -> DataFrame:
    """Churn rate of subscribers grouped by their mean session size."""
    means = usage.groupBy("customer_id").agg(F.avg("data_used_gb").alias("mean_gb"),
                                             _count().alias("n_sessions"))
    df = lookup_join(churn.select("customer_id", "churn_flag"), means, "customer_id")
    segment = F.when(F.col("n_sessions").isNull(), F.lit("No Usage")).otherwise(
        fn.customer_usage_segment("mean_gb"))
    return _churn_rate_by(df.withColumn("segment", segment), "segment")


def repeat_complainers(complaints: DataFrame, min_complaints: int = 3) -> DataFrame:
    """Subscribers with at least ``min_complaints`` tickets, their span and variety."""
    return (complaints.groupBy("customer_id")
            .agg(_count().alias("complaints"),
                 F.countDistinct("complaint_type").alias("distinct_types"),
                 F.min("complaint_day").alias("first_day"),
                 F.max("complaint_day").alias("last_day"),
                 F.count_if(F.col("status") == "OPEN").alias("open_now"))
            .where(F.col("complaints") >= min_complaints))


def sla_breach_rate_by_type(complaints: DataFrame) -> DataFrame:
    """Share of complaints resolved late ('Delayed'), per complaint type."""
    return (complaints.groupBy("complaint_type")
            .agg(_count().alias("tickets"),
                 F.count_if(F.col("resolution_category") == "Delayed").alias("delayed"))
            .withColumn("breach_rate", fn.ratio("delayed", "tickets")))


def usage_by_hour_of_day(usage: DataFrame) -> DataFrame:
    """Sessions, data and mean minutes by the hour sessions start."""
    return (usage.withColumn("hour", fn.hour_of_day("session_date"))
            .where(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(_count().alias("sessions"),
                 fn.sum_hundredths("data_used_gb").alias("total_data_gb"),
                 F.avg("session_duration_min").alias("avg_duration_min")))


def revenue_by_device_type(revenue: DataFrame) -> DataFrame:
    """Net revenue and paying subscribers per device type."""
    return (revenue.groupBy("device_type")
            .agg(fn.exact_sum("net_revenue").alias("revenue"),
                 F.countDistinct("customer_id").alias("paying_customers")))


def shared_email_customers(customers: DataFrame) -> DataFrame:
    """E-mail addresses used by more than one subscriber."""
    return (customers.where(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.min("customer_id").alias("first_customer_id"))
            .where(F.col("customers") >= 2))


def churned_with_recent_usage(customers: DataFrame, usage: DataFrame, window_days: int = 30,
                              checkpoint: bool = True) -> DataFrame:
    """Churned subscribers who still had sessions in the last ``window_days`` of the data.

    Sessions are first summed per customer and day (checkpointed), so finding the last day
    of the data and summing the recent days both read that small table, not the sessions.
    """
    hundredths, has_nan = fn.hundredths_parts("data_used_gb")
    daily = (usage.where(F.col("usage_date").isNotNull())
             .groupBy("customer_id", "usage_date")
             .agg(_count().alias("__n"), hundredths.alias("__h"), has_nan.alias("__nan")))
    if checkpoint:
        checkpoint_dir(usage.sparkSession)
        daily = daily.checkpoint(eager=True)
    last_day = daily.agg(F.max("usage_date")).scalar()
    recent = F.col("usage_date") > F.date_sub(last_day, window_days)
    per_customer = (daily.groupBy("customer_id")
                    .agg(F.sum(F.when(recent, F.col("__n"))).alias("recent_sessions"),
                         fn.hundredths_total(F.sum(F.when(recent, F.col("__h"))),
                                             F.max(F.when(recent, F.col("__nan"))))
                         .alias("recent_data_gb"),
                         F.max("usage_date").alias("last_usage_date"))
                    .where(F.col("recent_sessions") > 0))
    churned = customers.where(F.col("churn_flag") == 1).select("customer_id")
    return per_customer.join(churned, "customer_id").select(
        "customer_id", F.col("recent_sessions").cast("bigint"), "recent_data_gb",
        "last_usage_date")


def quota_overage_by_month(usage: DataFrame, customers: DataFrame, plans: DataFrame,
                           plans_broadcast: bool | int = True) -> DataFrame:
    """Subscriber-months whose data use exceeded the current plan's quota."""
    monthly = (usage.where(F.col("usage_date").isNotNull())
               .groupBy("customer_id", fn.month_start("usage_date").alias("month"))
               .agg(fn.sum_hundredths("data_used_gb").alias("used_gb")))
    plan_of = customers.select("customer_id", "plan_id").where(F.col("plan_id").isNotNull())
    quota = plans.select("plan_id", "data_quota_gb")
    if plans_broadcast:
        quota = F.broadcast(quota)
    df = monthly.join(plan_of, "customer_id").join(quota, "plan_id")
    df = df.where(~F.isnan("used_gb") & (F.col("used_gb") > F.col("data_quota_gb")))
    return df.select("customer_id", "month", "plan_id", "data_quota_gb", "used_gb",
                     (F.col("used_gb") - F.col("data_quota_gb")).alias("overage_gb"))


def join_cohort_recharge_retention(customers: DataFrame, recharge: DataFrame) -> DataFrame:
    """For each join-month cohort, how many subscribers paid in each month."""
    cohort_of = (customers.where(F.col("join_date").isNotNull())
                 .select("customer_id", fn.month_start("join_date").alias("cohort_month")))
    sizes = cohort_of.groupBy("cohort_month").agg(_count().alias("cohort_size"))
    active = (successful_recharges(recharge).where(F.col("recharge_day").isNotNull())
              .select("customer_id", fn.month_start("recharge_day").alias("activity_month"))
              .distinct())
    paying = (active.join(cohort_of, "customer_id")
              .groupBy("cohort_month", "activity_month")
              .agg(_count().alias("paying_customers")))
    return (paying.join(sizes, "cohort_month")
            .select("cohort_month", "activity_month", "cohort_size", "paying_customers",
                    fn.ratio("paying_customers", "cohort_size").alias("retention")))


def complaint_keyword_counts(complaints: DataFrame) -> DataFrame:
    """Per complaint type and word of the remarks: complaints mentioning it and mentions."""
    exploded = (complaints.where(F.col("remarks").isNotNull())
                .select("complaint_id", "complaint_type",
                        F.explode(fn.words("remarks")).alias("word")))
    per_ticket = (exploded.groupBy("complaint_id", "complaint_type", "word")
                  .agg(_count().alias("n")))
    return (per_ticket.groupBy("complaint_type", "word")
            .agg(_count().alias("complaints"), F.sum("n").alias("mentions")))


def inactive_paying_customers(customers: DataFrame, recharge: DataFrame) -> DataFrame:
    """Subscribers marked inactive or churned who still made successful payments."""
    flagged = customers.where((F.col("is_active") == F.lit(False)) | (F.col("churn_flag") == 1))
    paid = (successful_recharges(recharge).groupBy("customer_id")
            .agg(_count().alias("payments"), fn.exact_sum("net_revenue").alias("revenue"),
                 F.max("recharge_day").alias("last_recharge_day")))
    return (flagged.select("customer_id", "is_active", "churn_flag").join(paid, "customer_id")
            .select("customer_id", "is_active", "churn_flag", "payments", "revenue",
                    "last_recharge_day"))


def churn_by_device_type(churn: DataFrame) -> DataFrame:
    """Customers, churned customers and churn rate per stored device type."""
    return _churn_rate_by(churn, "device_type")


def revenue_by_recharge_category(recharge: DataFrame) -> DataFrame:
    """Successful recharges, net revenue and gross amount per gross-amount band."""
    return (successful_recharges(recharge).groupBy("recharge_category")
            .agg(_count().alias("recharges"), fn.exact_sum("net_revenue").alias("revenue"),
                 fn.exact_sum("amount").alias("gross_amount")))


def usage_by_plan_network(usage: DataFrame, plans: DataFrame,
                          plans_broadcast: bool | int = True) -> DataFrame:
    """Sessions and gigabytes per network generation (5G or 4G) of the plan billed.

    Sessions are summed per billed plan first; only the per-plan totals meet the catalogue.
    """
    per_plan = usage.groupBy("plan_id").agg(_count().alias("sessions"),
                                            fn.sum_hundredths("data_used_gb").alias("gb"))
    labelled = lookup_join(per_plan, plans, "plan_id", ["network_category"],
                           broadcast_rows=plans_broadcast)
    return (labelled.groupBy("network_category")
            .agg(F.sum("sessions").cast("bigint").alias("sessions"),
                 F.sum("gb").alias("total_data_gb")))


# Reports over customer attributes, summarised per customer before the customer join --------
def _usage_per_customer(usage: DataFrame) -> DataFrame:
    hundredths, has_nan = fn.hundredths_parts("data_used_gb")
    return usage.groupBy("customer_id").agg(_count().alias("sessions"),
                                            hundredths.alias("hundredths"),
                                            has_nan.alias("has_nan"))


def usage_by_device(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Sessions and gigabytes per subscriber device type (the gold usage report).

    Sessions are summed per customer first, so the join with the customer master carries one
    row per customer instead of every session and a hot account costs one row.
    """
    per_customer = lookup_join(_usage_per_customer(usage), customers, "customer_id",
                               ["device_type"])
    return (per_customer.groupBy("device_type")
            .agg(F.sum("sessions").cast("bigint").alias("sessions"),
                 fn.hundredths_total(F.sum("hundredths"), F.max("has_nan"))
                 .alias("total_data_gb")))


def top_data_users(usage: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k subscribers with the most data (the gold usage report); names join the winners."""
    per_customer = _usage_per_customer(usage).select(
        "customer_id", fn.hundredths_total("hundredths", "has_nan").alias("total_data"))
    best = top_k(per_customer, "total_data", k, ties=["customer_id"])
    named = lookup_join(best, customers, "customer_id", ["first_name", "last_name"])
    return (named.select("customer_id", "first_name", "last_name", "total_data")
            .orderBy(F.col("total_data").desc_nulls_last(),
                     F.col("customer_id").asc_nulls_last()))


def revenue_by_device_type_from_facts(recharge: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue and paying subscribers per device type, summed per customer first."""
    total, has_nan = fn.decimal_parts("net_revenue")
    per_customer = (successful_recharges(recharge).groupBy("customer_id")
                    .agg(total.alias("__exact"), has_nan.alias("__nan")))
    labelled = lookup_join(per_customer, customers, "customer_id", ["device_type"])
    return (labelled.groupBy("device_type")
            .agg(fn.decimal_total(F.sum("__exact"), F.max("__nan")).alias("revenue"),
                 _count().alias("paying_customers")))


def plan_performance(plans: DataFrame, customers: DataFrame, recharge: DataFrame,
                     usage: DataFrame) -> DataFrame:
    """One row per silver plan: current subscribers and churn, paid revenue, billed usage.

    Each fact is summarised per plan first; only one row per plan meets the catalogue.
    """
    subscribers = customers.groupBy("plan_id").agg(_count().alias("current_customers"),
                                                   F.sum("churn_flag").alias("churned_customers"))
    paid = (successful_recharges(recharge).groupBy("plan_id")
            .agg(_count().alias("paid_recharges"),
                 fn.exact_sum("net_revenue").alias("paid_revenue")))
    billed = usage.groupBy("plan_id").agg(_count().alias("billed_sessions"),
                                          fn.sum_hundredths("data_used_gb").alias("billed_data_gb"))
    base = plans.select("plan_id", "plan_name", "plan_type", "monthly_price", "price_category",
                        "network_category")
    df = lookup_join(lookup_join(lookup_join(base, subscribers, "plan_id"), paid, "plan_id"),
                     billed, "plan_id")
    return df.select(
        "plan_id", "plan_name", "plan_type", "monthly_price", "price_category",
        "network_category",
        F.coalesce("current_customers", F.lit(0)).cast("bigint").alias("current_customers"),
        F.col("churned_customers").cast("bigint").alias("churned_customers"),
        F.coalesce("paid_recharges", F.lit(0)).cast("bigint").alias("paid_recharges"),
        F.coalesce("paid_revenue", F.lit(0.0)).alias("paid_revenue"),
        F.coalesce("billed_sessions", F.lit(0)).cast("bigint").alias("billed_sessions"),
        F.coalesce("billed_data_gb", F.lit(0.0)).alias("billed_data_gb"))


def churn_by_preferred_channel(churn: DataFrame) -> DataFrame:
    """Customers, churned customers and churn rate per preferred contact channel."""
    return _churn_rate_by(churn, "preferred_channel")


def complaint_update_report(raw_complaints: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per complaint type: tickets, tickets delivered again in a differing version (an update,
    mostly an open ticket that was closed), and the mean span of resolution days between an
    updated ticket's versions. A missing resolution time counts as 0 days.

    Raw rows are first reduced to distinct versions per ticket (exact copies collapse in each
    task), then to one summary row per ticket, which meets the silver ticket for its type.
    """
    valid = raw_complaints.where(F.col("customer_id").isNotNull())
    versions = valid.groupBy(*valid.columns).agg(_count().alias("__copies"))
    days = F.coalesce("resolution_days", F.lit(0))
    per_ticket = (versions.groupBy("complaint_id")
                  .agg(_count().alias("__versions"),
                       (F.max(days) - F.min(days)).alias("__extra_days")))
    typed = complaints.select("complaint_id", "complaint_type").join(per_ticket, "complaint_id")
    updated = F.col("__versions") > 1
    return (typed.groupBy("complaint_type")
            .agg(_count().alias("tickets"),
                 F.count_if(updated).alias("updated_tickets"),
                 F.avg(F.when(updated, F.col("__extra_days"))).alias("avg_extra_days"))
            .withColumn("update_rate", fn.ratio("updated_tickets", "tickets"))
            .select("complaint_type", "tickets", "updated_tickets", "update_rate",
                    "avg_extra_days"))


def plan_change_flows(recharge: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Subscribers moving between tariff plans, per (from plan, to plan, month of the move).

    A move is a successful recharge whose plan differs from the same subscriber's previous
    successful recharge (by day, then recharge id; recharges without a day or plan are left
    out). The previous recharge is found by range-partitioned ordering, so an account with a
    large share of all payments is spread over many tasks.
    """
    paid = (successful_recharges(recharge)
            .where(F.col("recharge_day").isNotNull() & F.col("plan_id").isNotNull())
            .select("customer_id", "recharge_day", "recharge_id", "plan_id"))
    ordered = previous_in_group(paid, "customer_id", ["recharge_day", "recharge_id"],
                                "plan_id", "from_plan_id", checkpoint=checkpoint)
    moves = ordered.where(F.col("from_plan_id").isNotNull()
                          & (F.col("from_plan_id") != F.col("plan_id")))
    return (moves.groupBy("from_plan_id", F.col("plan_id").alias("to_plan_id"),
                          fn.month_start("recharge_day").alias("month"))
            .agg(_count().alias("moves"), F.countDistinct("customer_id").alias("customers")))


def customer_value_segments(customers: DataFrame, recharge: DataFrame) -> DataFrame:
    """Each paying subscriber's net revenue to date, paying months, mean monthly revenue and
    value band, to rank customers for retention offers.

    Payments are summarised per customer and month first, then per customer. Payments without a
    date count in the revenue but name no month; a subscriber with no others has a monthly revenue
    of all of them. Subscribers absent from the master are left out.
    """
    total, has_nan = fn.decimal_parts("net_revenue")
    monthly = (successful_recharges(recharge)
               .groupBy("customer_id", fn.month_start("recharge_day").alias("month"))
               .agg(total.alias("__exact"), has_nan.alias("__nan")))
    per_customer = (monthly.groupBy("customer_id")
                    .agg(fn.decimal_total(F.sum("__exact"), F.max("__nan")).alias("net_revenue"),
                         F.count("month").alias("paying_months")))
    known = per_customer.join(customers.select("customer_id"), "customer_id")
    mean = F.col("net_revenue") / F.greatest("paying_months", F.lit(1))
    return known.select("customer_id", "net_revenue", "paying_months",
                        mean.alias("monthly_revenue"), fn.value_band(mean).alias("value_band"))
