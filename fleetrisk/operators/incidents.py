"""From single alarms to incidents: episodes of an alarm flood, and the tickets that alarms lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import SUM_DECIMAL
from fleetrisk.operators.alarms import distinct_alarms
from fleetrisk.settings import NETWORK_TYPES, P1_PRIORITY


def _episode_number(start: str, end: str, gap: Column, window: WindowSpec) -> tuple[Column, Column]:
    """Whether a row starts a new episode, and the running number of such starts."""
    before = F.lag(end).over(window)
    return (before.isNull() | (F.col(start) > before + gap)).cast("long"), F.sum("_starts").over(window)


def alarm_episodes(alarms: DataFrame, minutes: int = 15) -> DataFrame:
    """One row per episode: alarms of an asset that follow each other within ``minutes``.

    Episodes are found inside each asset's hours first. What is then put in order per
    asset are the few episodes of each hour, so a flapping device's alarms are never
    sorted in one task.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    rows = distinct_alarms(alarms, ["asset_id", "timestamp", "severity", "acknowledged", "event_type"]).withColumn("_hour", F.date_trunc("hour", "timestamp"))
    starts, number = _episode_number("timestamp", "timestamp", gap, Window.partitionBy("asset_id", "_hour").orderBy("timestamp"))
    within_hours = rows.withColumn("_starts", starts).withColumn("_number", number).groupBy("asset_id", "_hour", "_number").agg(
        F.min("timestamp").alias("episode_start"),
        F.max("timestamp").alias("episode_end"),
        F.count("*").alias("alarm_count"),
        F.count_if(F.col("severity") == "Critical").alias("critical_count"),
        F.count_if(~F.col("acknowledged")).alias("unacknowledged_count"),
        F.collect_set("event_type").alias("_types"),
    )
    starts, number = _episode_number("episode_start", "episode_end", gap, Window.partitionBy("asset_id").orderBy("episode_start"))
    return within_hours.withColumn("_starts", starts).withColumn("_number", number).groupBy("asset_id", "_number").agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        *[F.sum(c).alias(c) for c in ("alarm_count", "critical_count", "unacknowledged_count")],
        F.size(F.array_distinct(F.flatten(F.collect_set("_types")))).cast("long").alias("event_type_count"),
    ).drop("_number")


def alarm_ticket_outcomes(alarms: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per device type and event type: how many alarms led to tickets, how urgent these were and how long they took.

    Tickets without a known alarm form one more row, with both types NULL. Tickets are
    added up per alarm before the join, so an alarm named by very many of them is one row there.
    """
    hours = F.col("resolution_time_hrs")
    per_alarm = tickets.groupBy("alarm_id").agg(
        F.count("*").alias("tickets"),
        F.count_if(F.col("priority") == P1_PRIORITY).alias("p1"),
        F.count_if("reopened").alias("reopened"),
        F.sum(hours.cast(SUM_DECIMAL)).alias("hours"),
        F.count(hours).alias("timed"),
    )
    known = distinct_alarms(alarms, ["device_type", "event_type"]).withColumn("known", F.lit(1))
    n_alarms, n_ticketed = F.count("known"), F.count_if(F.col("known").isNotNull() & F.col("tickets").isNotNull())
    mean_cents = F.try_divide((F.sum("hours") * 100).cast("double"), F.sum("timed").cast("double"))
    return (
        known.join(per_alarm, "alarm_id", "full")
        .groupBy("known", "device_type", "event_type")
        .agg(
            n_alarms.alias("alarm_count"),
            n_ticketed.alias("ticketed_alarm_count"),
            F.try_divide(n_ticketed * F.lit(100.0), n_alarms).alias("ticketed_pct"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("tickets", "ticket_count"), ("p1", "p1_count"), ("reopened", "reopened_count"))],
            (F.rint(mean_cents) / 100).alias("avg_resolution_hrs"),
        )
        .drop("known")
    )


POWER_EVENTS = ("MainsFail", "OnBattery")


def sited_alarms(alarms: DataFrame, assets: DataFrame) -> DataFrame:
    """Each alarm once, with its asset's registered type and site; the site is NULL for assets without building or register entry."""
    sites = assets.where("building is not null").select("asset_id", "division", "building", "device_type")
    return distinct_alarms(alarms, ["asset_id", "timestamp", "event_type"]).join(sites, "asset_id", "left")


def power_alarms_without_site(alarms: DataFrame, assets: DataFrame, events: tuple[str, ...] = POWER_EVENTS) -> DataFrame:
    """One row, ``alarm_count``: power alarms of UPS units that belong to no site.

    The alarm itself says what device raised it where the register doesn't.
    """
    types = assets.select("asset_id", F.col("device_type").alias("_type"), "building")
    power = distinct_alarms(alarms.where(F.col("event_type").isin(*events)), ["asset_id", "device_type"]).join(types, "asset_id", "left")
    return power.where((F.coalesce("_type", "device_type") == "UPS") & F.col("building").isNull()).agg(F.count("*").alias("alarm_count"))


def site_power_incidents(alarms: DataFrame, assets: DataFrame, minutes: int = 60, events: tuple[str, ...] = POWER_EVENTS) -> DataFrame:
    """One row per power incident of a site (division and building), with the network alarms that came with it.

    Power alarms of a site's UPS units that follow each other within ``minutes`` are
    one incident. Routers and switches count from its start until ``minutes`` after
    its end. As in :func:`alarm_episodes`, incidents are found inside hours first.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    site = ["division", "building"]
    sited = sited_alarms(alarms, assets).where("building is not null")
    power = sited.where((F.col("device_type") == "UPS") & F.col("event_type").isin(*events)).withColumn("_hour", F.date_trunc("hour", "timestamp"))
    starts, number = _episode_number("timestamp", "timestamp", gap, Window.partitionBy(*site, "_hour").orderBy("timestamp"))
    within_hours = power.withColumn("_starts", starts).withColumn("_number", number).groupBy(*site, "_hour", "_number").agg(
        F.min("timestamp").alias("incident_start"), F.max("timestamp").alias("incident_end"), F.count("*").alias("power_alarm_count"), F.collect_set("asset_id").alias("_units")
    )
    starts, number = _episode_number("incident_start", "incident_end", gap, Window.partitionBy(*site).orderBy("incident_start"))
    incidents = within_hours.withColumn("_starts", starts).withColumn("_number", number).groupBy(*site, "_number").agg(
        F.min("incident_start").alias("incident_start"),
        F.max("incident_end").alias("incident_end"),
        F.sum("power_alarm_count").alias("power_alarm_count"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_units")))).cast("long").alias("ups_count"),
    ).drop("_number")

    # Incidents and network alarms meet by site and hour.
    network = sited.where(F.col("device_type").isin(*NETWORK_TYPES)).select(*site, "asset_id", "timestamp", F.date_trunc("hour", "timestamp").alias("_hour"))
    until = F.col("incident_end") + gap
    hours = F.sequence(F.date_trunc("hour", "incident_start"), F.date_trunc("hour", until), F.expr("interval 1 hour"))
    covered = incidents.select(*site, "incident_start", until.alias("_until"), F.explode(hours).alias("_hour"))
    met = network.join(covered, [*site, "_hour"]).where("timestamp between incident_start and _until").groupBy(*site, "incident_start", "asset_id")
    met = met.agg(F.count("*").alias("_n"), F.min("timestamp").alias("_first")).groupBy(*site, "incident_start").agg(
        F.sum("_n").alias("network_alarm_count"), F.count("*").alias("network_device_count"), F.min("_first").alias("first_network_alarm")
    )
    devices = assets.where(F.col("device_type").isin(*NETWORK_TYPES)).groupBy(*site).agg(F.count("*").alias("site_network_devices"))
    counts = ["network_alarm_count", "network_device_count", "site_network_devices"]
    found = incidents.join(met, [*site, "incident_start"], "left").join(devices, site, "left").na.fill(0, counts)
    return found.select(*incidents.columns, *counts[:2], "first_network_alarm", counts[2])
