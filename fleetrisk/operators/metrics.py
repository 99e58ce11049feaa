"""Daily-metric operators: spike flags, memory trend and per-asset summaries.

Daily metrics hold one row per device and day, so an asset contributes at most
one row per calendar day; the per-asset window below is bounded by the length
of the history, not by data volume.  All three steps (de-duplication, the
per-asset window and the per-asset aggregate) run after a single hash
partitioning on ``asset_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import exact_mean, round_half_even
from fleetrisk.settings import DEFAULT, Settings


#: Device-days that one task sorts at most, on average over the partitions; they take some 200 MB.
PARTITION_ROWS = 250_000


def _above(c: str, limit: float) -> Column:
    # NULL compares as unknown; NaN was turned into NULL on read.
    return F.coalesce(F.col(c) > F.lit(limit), F.lit(False))


def spike_flag(settings: Settings = DEFAULT, use_errors: bool = True) -> Column:
    """CPU, memory or latency above its threshold (and, for history, errors above theirs)."""
    flag = (
        _above("avg_cpu_pct", settings.spike_cpu)
        | _above("avg_mem_pct", settings.spike_mem)
        | _above("avg_latency_ms", settings.spike_latency)
    )
    if use_errors:
        flag = flag | _above("error_count", settings.spike_errors)
    return flag


def partitioned_by_asset(metrics: DataFrame, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """``metrics`` hash-partitioned on ``asset_id``, into more partitions the more rows there are.

    With a fixed number of partitions, the memory of a task would grow with the table.
    """
    # Counting reads no column of a stored table.
    needed = -(-metrics.count() // partition_rows)
    if needed <= 1:
        return metrics.repartition("asset_id")
    return metrics.repartition(max(needed, metrics.sparkSession.sparkContext.defaultParallelism), "asset_id")


def distinct_device_days(metrics: DataFrame, partitioned: bool = True) -> DataFrame:
    """One row per (asset_id, date); repeats are exact copies.

    With ``partitioned``, rows are first hash-partitioned on ``asset_id`` so the
    de-duplication, the per-asset window and the per-asset aggregate share one
    shuffle.
    """
    if partitioned:
        metrics = partitioned_by_asset(metrics)
    return metrics.dropDuplicates(["asset_id", "date"])


def metric_spike_flags(metrics: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per device-day with the history spike flag."""
    return distinct_device_days(metrics, partitioned=False).select(
        "asset_id", "date", spike_flag(settings).alias("anomaly_spike")
    )


def with_memory_trend(days: DataFrame, lag_rows: int = 6) -> DataFrame:
    """Adds memory now minus memory ``lag_rows`` reported rows earlier (2 dp; 0 for the first rows)."""
    w = Window.partitionBy("asset_id").orderBy("date")
    earlier = F.lag("avg_mem_pct", lag_rows).over(w)
    trend = F.when(earlier.isNull() & (F.row_number().over(w) <= F.lit(lag_rows)), F.lit(0.0)).otherwise(
        round_half_even(F.col("avg_mem_pct") - earlier, 2)
    )
    return days.withColumn("memory_pressure_trend", trend)


def memory_trend(metrics: DataFrame) -> DataFrame:
    """One row per device-day with the memory pressure trend."""
    return with_memory_trend(distinct_device_days(metrics)).select("asset_id", "date", "memory_pressure_trend")


def metric_features(metrics: DataFrame, settings: Settings = DEFAULT, with_ups: bool = False) -> DataFrame:
    """Per-asset sums and exact rounded means of the daily metrics.

    With ``with_ups`` the four UPS summaries are computed in the same aggregate.
    """
    days = with_memory_trend(distinct_device_days(metrics)).withColumn("_spike", spike_flag(settings))
    return days.groupBy("asset_id").agg(*reading_aggregates(), *(ups_aggregates() if with_ups else []))


def live_metric_features(metrics: DataFrame, feed: DataFrame, settings: Settings = DEFAULT, with_ups: bool = False) -> DataFrame:
    """The columns of :func:`metric_features` over the history and every live reading.

    A live reading is one more row beside the history's row for its date. It is flagged
    with the live spike rule and brings its own memory trend.
    """
    days = with_memory_trend(distinct_device_days(metrics)).withColumn("_spike", spike_flag(settings))
    live = feed.withColumn("_spike", spike_flag(settings, use_errors=False))
    rows = days.unionByName(live.drop("generated_at"), allowMissingColumns=True)
    return rows.groupBy("asset_id").agg(*reading_aggregates(), *(ups_aggregates() if with_ups else []))


def reading_aggregates() -> list[Column]:
    """Sums and exact rounded means of readings with their spike flag and memory trend."""
    return [
        F.count_if(F.col("_spike")).alias("log_anomaly_days"),
        F.sum("error_count").alias("log_error_total"),
        F.sum("warning_count").alias("log_warning_total"),
        exact_mean("avg_cpu_pct", 2).alias("avg_cpu"),
        exact_mean("avg_mem_pct", 2).alias("avg_mem"),
        exact_mean("avg_latency_ms", 1).alias("avg_latency"),
        F.sum("auth_failure_count").alias("auth_failures_total"),
        F.count_if(F.col("_spike")).alias("anomaly_spike_count"),
        exact_mean("memory_pressure_trend", 2).alias("memory_pressure_trend"),
        F.sum("open_change_requests").alias("open_change_requests"),
    ]


def ups_aggregates() -> list[Column]:
    """Aggregates of the UPS columns: battery health mean and minimum, load and runtime means (2 dp)."""
    return [
        exact_mean("battery_health_pct", 2).alias("avg_battery_health"),
        round_half_even(F.min("battery_health_pct"), 2).alias("min_battery_health"),
        exact_mean("ups_load_pct", 2).alias("avg_ups_load"),
        exact_mean("ups_runtime_min", 2).alias("avg_ups_runtime"),
    ]


def ups_metric_features(metrics: DataFrame) -> DataFrame:
    """Per-asset battery health (mean, minimum), load and runtime means, 2 dp."""
    return distinct_device_days(metrics, partitioned=False).groupBy("asset_id").agg(*ups_aggregates())
