"""The network side of data sessions: which tower served them, where it stands, and what follows
for complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics import functions as fn
from subscriber_analytics.operators.dedup import dedup_by_key
from subscriber_analytics.operators.joins import lookup_join

# Catalogues of up to so many rows are copied to every task; larger ones are joined by a shuffle.
CATALOGUE_ROWS = 1_000_000


def one_per_key(catalogue: DataFrame) -> DataFrame:
    """Rows with a value in the first column, one for each: the one that sorts first."""
    key = catalogue.columns[0]
    return dedup_by_key(catalogue.where(F.col(key).isNotNull()), key)


def clean_towers(towers: DataFrame) -> DataFrame:
    return one_per_key(towers).select(
        "tower_id", fn.clean_upper("tower_type").alias("tower_type"),
        fn.clean_upper("status").alias("tower_status"), "capacity_mbps", "location_id")


def clean_locations(locations: DataFrame) -> DataFrame:
    return one_per_key(locations).select(
        "location_id", *[fn.clean_title(c).alias(c) for c in ("city", "state", "zone")],
        "region_type")


def gold_network_analysis(usage: DataFrame, session_towers: DataFrame, towers: DataFrame,
                          locations: DataFrame) -> DataFrame:
    """One row per silver session with its tower and the tower's location.

    Sessions without a known tower or location stay, with NULLs. Sessions and tower links are both
    grouped by session to remove repeats, and the join keeps that layout: neither is shuffled
    again for it.
    """
    sessions = usage.select("usage_id", "customer_id", "data_used_gb", "session_duration_min",
                            "network_type", "usage_date")
    linked = lookup_join(sessions, one_per_key(session_towers), "usage_id")
    placed = lookup_join(linked, clean_towers(towers), "tower_id", broadcast_rows=CATALOGUE_ROWS)
    placed = lookup_join(placed, clean_locations(locations), "location_id",
                         broadcast_rows=CATALOGUE_ROWS)
    return placed.select(*sessions.columns, "tower_id", "tower_type", "tower_status",
                         "capacity_mbps", "location_id", "city", "state", "zone", "region_type")


def usage_by_area(network: DataFrame) -> DataFrame:
    """Sessions, subscribers and gigabytes per state, city, zone and tower status.

    Sessions are summed per subscriber first, so an account with very many of them is one row per
    area before subscribers are counted. Gigabytes that are not a number are left out.
    """
    area = ["state", "city", "zone", "tower_status"]
    hundredths, _ = fn.hundredths_parts("data_used_gb")
    per_customer = network.groupBy(*area, "customer_id").agg(
        F.count(F.lit(1)).alias("sessions"), hundredths.alias("hundredths"))
    return per_customer.groupBy(*area).agg(
        F.sum("sessions").alias("sessions"), F.count("customer_id").alias("subscribers"),
        (F.coalesce(F.sum("hundredths"), F.lit(0)) / F.lit(100.0)).alias("total_data_gb"))


def complaint_hotspots(complaints: DataFrame, usage: DataFrame, session_towers: DataFrame,
                       towers: DataFrame) -> DataFrame:
    """Complaints per tower that last served the subscriber and complaint type, set against the
    tower's sessions.

    The tower is that of the subscriber's last session on or before the day of the complaint; tower
    NULL collects complaints without one. Sessions and complaints are reduced to one row per
    subscriber and day before they meet in order of time, so even an account with a large share of
    all sessions is a short list.
    """
    known = one_per_key(towers).select("tower_id")
    links = one_per_key(session_towers).join(known, "tower_id", "left_semi")
    served = usage.select("usage_id", "customer_id", "usage_date").join(links, "usage_id")
    last = (served.where("usage_date IS NOT NULL")
            .groupBy("customer_id", F.col("usage_date").alias("day"))
            .agg(F.max(F.struct("usage_id", "tower_id"))["tower_id"].alias("tower_id")))
    raised = (complaints.where("complaint_day IS NOT NULL")
              .groupBy("customer_id", F.col("complaint_day").alias("day"), "complaint_type")
              .agg(F.count(F.lit(1)).alias("complaints")))
    timeline = last.unionByName(raised, allowMissingColumns=True)
    # Sessions of a day come before its complaints.
    so_far = (Window.partitionBy("customer_id").orderBy("day", F.col("complaints").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    traced = (timeline.withColumn("tower_id", F.last("tower_id", ignorenulls=True).over(so_far))
              .where("complaints IS NOT NULL")
              .groupBy("tower_id", "complaint_type", "customer_id")
              .agg(F.sum("complaints").alias("complaints")))
    per_tower = traced.groupBy("tower_id", "complaint_type").agg(
        F.sum("complaints").alias("complaints"), F.count(F.lit(1)).alias("subscribers"))
    traffic = served.groupBy("tower_id").agg(F.count(F.lit(1)).alias("tower_sessions"))
    return per_tower.join(traffic, "tower_id", "left").select(
        "tower_id", "complaint_type", "complaints", "subscribers", "tower_sessions",
        (F.lit(1000.0) * F.col("complaints") / F.col("tower_sessions"))
        .alias("complaints_per_1000_sessions"))


def lapsed_plan_usage(usage: DataFrame, recharge: DataFrame, plans: DataFrame) -> DataFrame:
    """Prepaid sessions on days that no payment covered, per subscriber who had paid before.

    A successful payment covers the validity of its plan, from its own day on. In order of time,
    the latest end so far tells whether a day is covered, which merges overlapping periods.
    Sessions are summed per subscriber and day first. Gigabytes that are not a number are left out.
    """
    catalogue = plans.select("plan_id", "plan_type", "validity_days")
    paid = lookup_join(recharge.where("status = 'SUCCESS' AND recharge_day IS NOT NULL")
                       .select("customer_id", "plan_id", "recharge_day"), catalogue, "plan_id",
                       ["validity_days"], broadcast_rows=CATALOGUE_ROWS)
    end = F.date_add("recharge_day", F.greatest(F.coalesce("validity_days", F.lit(0)), F.lit(0)) - 1)
    periods = paid.groupBy("customer_id", F.col("recharge_day").alias("day")).agg(
        F.max(end).alias("covered_to"))
    hundredths, _ = fn.hundredths_parts("data_used_gb")
    prepaid = lookup_join(usage.where("usage_date IS NOT NULL")
                          .select("customer_id", "plan_id", "usage_date", "data_used_gb"),
                          catalogue, "plan_id", ["plan_type"], broadcast_rows=CATALOGUE_ROWS)
    used = (prepaid.where("plan_type = 'Prepaid'")
            .groupBy("customer_id", F.col("usage_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), hundredths.alias("hundredths")))
    so_far = (Window.partitionBy("customer_id").orderBy("day", F.col("sessions").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (periods.unionByName(used, allowMissingColumns=True)
            .withColumn("covered_to", F.max("covered_to").over(so_far))
            .where("sessions IS NOT NULL AND covered_to < day").groupBy("customer_id")
            .agg(F.sum("sessions").alias("uncovered_sessions"),
                 (F.coalesce(F.sum("hundredths"), F.lit(0)) / F.lit(100.0)).alias("uncovered_gb"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day")))


HOUR = 3600
EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def tower_peak_load(usage: DataFrame, session_towers: DataFrame, towers: DataFrame) -> DataFrame:
    """Each tower's busiest clock hour and the share of its capacity used then.

    A session's megabytes are spread evenly over its minutes. It adds two rows, however long it is:
    one for the hour in which it starts and one for the hour in which it ends, each with what it
    moves less than a full hour and the change of the hourly rate. Running sums of the rates give
    the load of every hour. Sums are decimals, so what a session adds at its start is taken off
    exactly at its end. Sessions without a time of day, or with a size that is no number, are left
    out.
    """
    timed = usage.where(r"session_date RLIKE '^\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d$'").where(
        ~F.isnan("data_used_mb")).select(
        "usage_id", F.coalesce("data_used_mb", F.lit(0.0)).alias("mb"),
        (F.greatest(F.coalesce("session_duration_min", F.lit(0)), F.lit(0)).cast("long") * 60)
        .alias("seconds"), fn.parse_session_time("session_date").alias("time"))
    served = (timed.where("time IS NOT NULL")
              .withColumn("start", F.expr(f"timestampdiff(SECOND, {EPOCH}, time)"))
              .join(one_per_key(session_towers).where("tower_id IS NOT NULL"), "usage_id"))

    def exact(value):
        return value.cast("decimal(38,12)")

    lasting = F.col("seconds") > 0
    end = F.col("start") + F.col("seconds")
    rate = F.col("mb") / F.col("seconds")
    first, last = F.floor(F.col("start") / HOUR), F.floor((end - 1) / HOUR)
    full = F.when(lasting, exact(rate * HOUR)).otherwise(exact(F.lit(0)))
    change = F.when(lasting, 1).otherwise(0)
    starts = F.struct(
        first.alias("hour"), F.lit(1).alias("sessions"), change.alias("running"),
        full.alias("rate"), exact(F.when(lasting, rate * ((first + 1) * HOUR - F.col("start")))
                                  .otherwise(F.col("mb"))).alias("part"))
    ends = F.struct(
        last.alias("hour"), F.lit(0).alias("sessions"), (-change).alias("running"),
        (-full).cast("decimal(38,12)").alias("rate"),
        exact(-rate * ((last + 1) * HOUR - end)).alias("part"))
    changes = (served.select("tower_id", F.explode(F.when(lasting, F.array(starts, ends))
                                                   .otherwise(F.array(starts))).alias("c"))
               .select("tower_id", "c.*").groupBy("tower_id", "hour")
               .agg(*[F.sum(c).alias(c) for c in ("sessions", "running", "rate", "part")]))

    order = Window.partitionBy("tower_id").orderBy("hour")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.sum("rate").over(so_far)
    loads = changes.select(
        "tower_id", "hour", "sessions", (after - F.col("rate") + F.col("part")).alias("load"),
        after.alias("after"), F.sum("running").over(so_far).alias("running"),
        F.lead("hour").over(order).alias("next"))
    # Until the next change every hour has the same load; the first of them stands for all.
    steady = (F.col("running") > 0) & (F.col("next") > F.col("hour") + 1)
    hours = F.array(F.struct("hour", F.col("load").cast("double").alias("mb"), "sessions"),
                    F.when(steady, F.struct((F.col("hour") + 1).alias("hour"),
                                            F.col("after").cast("double").alias("mb"),
                                            F.lit(0).cast("long").alias("sessions"))))
    peaks = (loads.select("tower_id", F.explode(F.array_compact(hours)).alias("h"))
             .groupBy("tower_id").agg(
                 F.sum("h.sessions").alias("sessions"),
                 F.max_by("h", F.struct(F.round("h.mb", 3), -F.col("h.hour"))).alias("peak")))
    capacity = F.when(F.col("capacity_mbps") != 0, F.col("capacity_mbps"))
    return peaks.join(one_per_key(towers).select("tower_id", "capacity_mbps"), "tower_id").select(
        "tower_id", "sessions",
        F.expr(f"timestampadd(HOUR, peak.hour, {EPOCH})").cast("timestamp").alias("peak_hour"),
        F.col("peak.mb").alias("peak_mb"),
        (F.col("peak.mb") * 8 / HOUR / capacity).alias("utilisation"))
