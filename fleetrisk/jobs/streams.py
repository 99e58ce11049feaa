"""Streaming jobs over a dataset's live feeds, run until the landed files are processed.

Progress and output tables live in the dataset's output folder, so running a
job again resumes from its saved progress instead of starting over. A feed that
doesn't exist yet counts as empty.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.jobs import common as C
from fleetrisk.session import dataset_output
from fleetrisk.sources.schemas import LIVE_ALARM_FEED, LIVE_METRIC_FEED
from fleetrisk.sources.tables import read_if_stored, table_path
from fleetrisk.streaming import live as S
from fleetrisk.streaming.compaction import FILE_BYTES, finish_packing, pack_days


def _paths(spark: SparkSession, root: str, name: str, feed: str) -> tuple[str, str]:
    """Output table and progress folder of a stream.

    Progress is kept per feed location: a stream's saved offsets are only valid
    for the source they were taken from.
    """
    base = f"{dataset_output(spark, root)}/live"
    tag = hashlib.sha1(table_path(root, feed).encode()).hexdigest()[:8]
    return f"{base}/{name}", f"{base}/_progress/{name}-{tag}"


def _stored_or_empty(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The named columns of a stream's table, without rows as long as nothing has landed."""
    empty = spark.createDataFrame([], f"struct<{columns}>")
    stored = read_if_stored(spark, path)
    return empty if stored is None else stored.select(*empty.columns)


def live_alarm_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed live alarm batches into the conformed live-alarm table (each alarm once) and return it."""
    target, progress = _paths(spark, root, "live_alarms", "live_alarm_feed")
    finish_packing(spark, target)
    if S.has_feed(spark, table_path(root, "live_alarm_feed")):
        S.ingest_alarms(spark, table_path(root, "live_alarm_feed"), target, progress)
    return _stored_or_empty(spark, target, LIVE_ALARM_FEED.simpleString()[7:-1] + ",batch_date:date")


def live_metric_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed live metric batches, flagged with the live spike rule, into the conformed live-metric table and return it."""
    target, progress = _paths(spark, root, "live_metrics", "live_metric_feed")
    finish_packing(spark, target)
    if S.has_feed(spark, table_path(root, "live_metric_feed")):
        S.ingest_metrics(spark, table_path(root, "live_metric_feed"), target, progress)
    return _stored_or_empty(spark, target, LIVE_METRIC_FEED.simpleString()[7:-1] + ",anomaly_spike:boolean")


def live_table_compaction(spark: SparkSession, root: str, before: str = "2027-01-01", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Read both live feeds to their end, then pack the days before ``before`` of the conformed tables into fewer files.

    One row per table and day, with its rows and its files before and after.
    """
    live_alarm_ingest(spark, root)
    live_metric_ingest(spark, root)
    result = spark.createDataFrame([], "table_name string, batch_date date, row_count long, files_before long, files_after long")
    for name, feed in (("live_alarms", "live_alarm_feed"), ("live_metrics", "live_metric_feed")):
        packed = pack_days(spark, _paths(spark, root, name, feed)[0], before, file_bytes)
        if packed is not None:
            result = result.union(packed.select(F.lit(name), "batch_date", "row_count", "files_before", "files_after"))
    return result


def live_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Keep the snapshot table equal to the newest live alarm batch as batches land, and return it."""
    target, progress = _paths(spark, root, "latest_snapshot", "live_alarm_feed")
    if S.has_feed(spark, table_path(root, "live_alarm_feed")):
        S.latest_snapshot(spark, table_path(root, "live_alarm_feed"), target, progress)
    return S.read_snapshot(spark, target)


def live_alarm_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Keep running live alarm counts per register division and day as batches land, and return them."""
    target, progress = _paths(spark, root, "daily_trend", "live_alarm_feed")
    # The running counts are numbered by micro-batch, so they belong to one progress folder.
    target = target + "-" + progress.rsplit("-", 1)[1]
    if S.has_feed(spark, table_path(root, "live_alarm_feed")):
        S.daily_trend(spark, table_path(root, "live_alarm_feed"), C.assets(spark, root), target, progress)
    return S.read_daily_trend(spark, target)


def live_device_status(spark: SparkSession, root: str) -> DataFrame:
    """Keep one status per device from both live feeds as batches land: its alarms so far, its last alarm and its last reading."""
    tables = []
    for name, feed, keep in (("alarm_status", "live_alarm_feed", S.alarm_status), ("reading_status", "live_metric_feed", S.reading_status)):
        target, progress = _paths(spark, root, name, feed)
        # Status rows are numbered by micro-batch, so they belong to one progress folder.
        tables.append(target + "-" + progress.rsplit("-", 1)[1])
        if S.has_feed(spark, table_path(root, feed)):
            keep(spark, table_path(root, feed), tables[-1], progress)
    return S.read_device_status(spark, *tables)
