"""Streaming ingest of the live feeds.

Each job reads a feed folder as a file stream and writes with ``foreachBatch``.
Writes are idempotent per micro-batch: rows already stored (a re-delivered
batch, or a micro-batch replayed after a failure) are removed with an
anti-join against only the partitions the micro-batch touches, and per-batch
outputs are written to paths named by the micro-batch id.  Together with the
checkpointed progress this gives the same final tables after any restart.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.operators.metrics import spike_flag
from fleetrisk.sources.schemas import LIVE_ALARM_FEED, LIVE_METRIC_FEED
from fleetrisk.sources.tables import MissingColumnError, conform, read_if_stored
from fleetrisk.sources.versions import current_version
from fleetrisk.settings import DEFAULT, Settings

def _file_status(spark: SparkSession, path: str):
    """What is stored at ``path``, or None."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def _folder_and_pattern(spark: SparkSession, path: str) -> tuple[str, str]:
    """The folder to stream and the file names to take from it."""
    path = current_version(spark, path) or path
    status = _file_status(spark, path)
    if status is not None and status.isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return folder, name
    return path, "*"


def has_feed(spark: SparkSession, path: str) -> bool:
    """Whether a feed's file or folder exists yet."""
    return _file_status(spark, path) is not None


def stream_feed(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream with the declared schema, conformed.

    A feed stored as one file is streamed from its folder, filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, pattern = _folder_and_pattern(spark, path)
    return conform(reader.option("pathGlobFilter", pattern).parquet(folder), schema)


def missing_columns(files: DataFrame, schema: T.StructType) -> DataFrame:
    """``(path, missing)`` for each Parquet file of ``files`` (``path, content``) that lacks declared columns; read on the executors."""
    declared = [f.name for f in schema.fields]

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                held = set(pq.read_schema(pa.BufferReader(content.as_buffer())).names)
                missing = [name for name in declared if name not in held]
                if missing:
                    yield pa.RecordBatch.from_pydict({"path": [path], "missing": [", ".join(missing)]})

    return files.mapInArrow(run, "path string, missing string")


def check_files(spark: SparkSession, feed: str, schema: T.StructType, checkpoint: str) -> None:
    """Make sure that every file landed since the last check has all declared columns, also files without rows.

    This is a stream with its own progress, so each file is looked at once. A file
    that fails is reported again until it's gone. Called for each micro-batch, it
    covers all files of that batch, which landed before.
    """

    def handle(files: DataFrame, epoch: int) -> None:
        wrong = missing_columns(files, schema).first()
        if wrong is not None:
            raise MissingColumnError(f"{wrong.path} lacks declared column(s): {wrong.missing}")

    folder, pattern = _folder_and_pattern(spark, feed)
    files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").option("pathGlobFilter", pattern).load(folder)
    try:
        _run(files.select("path", "content"), handle, f"{checkpoint}-checked", None)
    except StreamingQueryException as exc:
        found = re.search(r"MissingColumnError: (.*)", str(exc))
        raise MissingColumnError(found.group(1)) if found else exc from exc


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if (trigger or {}).get("availableNow", True):
        query.awaitTermination()


def _append_new(spark: SparkSession, batch: DataFrame, target: str, keys: list[str]) -> None:
    """Append the rows of a micro-batch that ``target`` doesn't have yet, in partitions by ``batch_date``."""
    rows = batch.dropDuplicates(keys).withColumn("batch_date", F.to_date("generated_at")).persist()
    dates = [r[0] for r in rows.select("batch_date").distinct().collect()]
    stored = read_if_stored(spark, target) if dates else None
    new = rows
    if stored is not None:
        new = rows.join(stored.where(F.col("batch_date").isin(dates)).select(*keys), keys, "left_anti")
    if dates:
        new.write.mode("append").partitionBy("batch_date").parquet(target)
    rows.unpersist()


def ingest_alarms(spark: SparkSession, feed: str, target: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append each distinct live alarm once to ``target``, partitioned by ``batch_date``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        check_files(spark, feed, LIVE_ALARM_FEED, checkpoint)
        _append_new(spark, batch, target, ["alarm_id"])

    _run(stream_feed(spark, feed, LIVE_ALARM_FEED), handle, checkpoint, trigger)


def ingest_metrics(spark: SparkSession, feed: str, target: str, checkpoint: str, settings: Settings = DEFAULT, trigger: dict | None = None) -> None:
    """Append each live metric row once to ``target`` with the live spike rule (errors not counted)."""

    def handle(batch: DataFrame, epoch: int) -> None:
        check_files(spark, feed, LIVE_METRIC_FEED, checkpoint)
        _append_new(spark, batch.withColumn("anomaly_spike", spike_flag(settings, use_errors=False)), target, ["asset_id", "generated_at"])

    _run(stream_feed(spark, feed, LIVE_METRIC_FEED), handle, checkpoint, trigger)


def _latest_version(spark: SparkSession, target: str) -> int | None:
    """The greatest ``version=<n>`` folder under ``target``, from the file listing alone."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = status.getPath().toString() + "/_SUCCESS"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(marker)):
                versions.append(int(name.split("=", 1)[1]))
    return max(versions) if versions else None


def _micros(ts_col: str) -> F.Column:
    return F.unix_micros(F.col(ts_col))


def latest_snapshot(spark: SparkSession, feed: str, target: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep ``target`` equal to the newest batch seen so far.

    Snapshots are written as ``version=<generated_at in microseconds>``; only a
    batch newer than the stored version creates a new one, rows of the same
    batch arriving later are added to it, and older batches are ignored.
    Readers take the greatest version, so a restart never moves it back.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        newest = batch.agg(F.max("generated_at").alias("g"), F.max(_micros("generated_at")).alias("v")).first()
        if newest["v"] is None:
            return
        current = _latest_version(spark, target)
        if current is not None and newest["v"] < current:
            return
        rows = batch.where(_micros("generated_at") == F.lit(newest["v"])).dropDuplicates(["alarm_id"])
        path = f"{target}/version={newest['v']}"
        if current is not None and newest["v"] == current:
            have = spark.read.parquet(path).select("alarm_id")
            rows = rows.join(have, "alarm_id", "left_anti")
            rows.write.mode("append").parquet(path)
        else:
            # Files of an earlier attempt that was never finished are replaced.
            rows.write.mode("overwrite").parquet(path)

    _run(stream_feed(spark, feed, LIVE_ALARM_FEED), handle, checkpoint, trigger)


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The stored snapshot: the rows of the greatest committed version."""
    current = _latest_version(spark, target)
    if current is None:
        return spark.createDataFrame([], LIVE_ALARM_FEED)
    return spark.read.parquet(f"{target}/version={current}").select(*[f.name for f in LIVE_ALARM_FEED.fields])


def _first_seen(spark: SparkSession, batch: DataFrame, target: str, epoch: int) -> DataFrame:
    """The alarms that no earlier micro-batch had, each once and persisted; their ids are stored for later ones."""
    rows = batch.dropDuplicates(["alarm_id"]).withColumn("batch_date", F.to_date("generated_at"))
    dates = [r[0] for r in rows.select("batch_date").distinct().collect()]
    seen = read_if_stored(spark, f"{target}/seen") if dates else None
    if seen is not None:
        earlier = seen.where((F.col("epoch") < epoch) & F.col("batch_date").isin(dates)).select("alarm_id")
        rows = rows.join(earlier, "alarm_id", "left_anti")
    rows = rows.persist()
    rows.select("alarm_id", "batch_date").write.mode("overwrite").partitionBy("batch_date").parquet(f"{target}/seen/epoch={epoch}")
    return rows


def daily_trend(spark: SparkSession, feed: str, assets: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Running live alarm counts per register division and UTC day.

    Each micro-batch stores the alarm ids it counted
    (``seen/epoch=<id>/batch_date=<day>``, so later batches read only the days they touch) and
    its partial counts (``counts/epoch=<id>``); both are overwritten if the
    micro-batch is replayed, and ids counted by earlier micro-batches are
    removed first, so a re-delivered batch adds nothing.
    """
    divisions = assets.select("asset_id", "division")

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = _first_seen(spark, batch, target, epoch)
        counts = (
            rows.join(divisions, "asset_id")
            .groupBy("division", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("alarm_count"))
        )
        counts.write.mode("overwrite").parquet(f"{target}/counts/epoch={epoch}")
        rows.unpersist()

    _run(stream_feed(spark, feed, LIVE_ALARM_FEED), handle, checkpoint, trigger)


def read_daily_trend(spark: SparkSession, target: str) -> DataFrame:
    """The live daily trend: partial counts of every micro-batch summed per division and day."""
    counts = read_if_stored(spark, f"{target}/counts")
    if counts is None:
        return spark.createDataFrame([], "division string, day date, alarm_count bigint")
    return counts.groupBy("division", "day").agg(F.sum("alarm_count").cast("long").alias("alarm_count"))


_LAST_ALARM = "struct<last_alarm_at: timestamp, alarm_id: string, last_event_type: string, last_severity: string>"
_LAST_READING = "struct<last_reading_at: timestamp, avg_cpu_pct: double, avg_mem_pct: double, avg_latency_ms: double, anomaly_spike: boolean>"


def alarm_status(spark: SparkSession, feed: str, target: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep each device's alarm counts and last alarm in ``target``, one row per device and micro-batch that changed it.

    Alarms counted by earlier micro-batches are left out as in :func:`daily_trend`.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = _first_seen(spark, batch, target, epoch)
        last = F.max(F.struct(F.col("timestamp").alias("last_alarm_at"), "alarm_id", F.col("event_type").alias("last_event_type"), F.col("severity").alias("last_severity")))
        status = rows.groupBy("asset_id").agg(F.count("*").alias("alarm_count"), F.count_if(~F.col("acknowledged")).alias("unacknowledged_count"), last.alias("last"))
        status.write.mode("overwrite").parquet(f"{target}/status/epoch={epoch}")
        rows.unpersist()

    _run(stream_feed(spark, feed, LIVE_ALARM_FEED), handle, checkpoint, trigger)


def reading_status(spark: SparkSession, feed: str, target: str, checkpoint: str, settings: Settings = DEFAULT, trigger: dict | None = None) -> None:
    """Keep each device's last reading in ``target``, one row per device and micro-batch that has readings of it."""

    def handle(batch: DataFrame, epoch: int) -> None:
        flagged = batch.withColumn("anomaly_spike", spike_flag(settings, use_errors=False))
        last = F.max(F.struct(F.col("generated_at").alias("last_reading_at"), "avg_cpu_pct", "avg_mem_pct", "avg_latency_ms", "anomaly_spike"))
        flagged.groupBy("asset_id").agg(last.alias("last")).write.mode("overwrite").parquet(f"{target}/status/epoch={epoch}")

    _run(stream_feed(spark, feed, LIVE_METRIC_FEED), handle, checkpoint, trigger)


def read_device_status(spark: SparkSession, alarms: str, readings: str) -> DataFrame:
    """The current status of every device that either feed has named: the tables of :func:`alarm_status` and :func:`reading_status` together."""
    stored = read_if_stored(spark, f"{alarms}/status")
    if stored is None:
        stored = spark.createDataFrame([], f"asset_id string, alarm_count long, unacknowledged_count long, last {_LAST_ALARM}")
    raised = stored.groupBy("asset_id").agg(F.sum("alarm_count").alias("alarm_count"), F.sum("unacknowledged_count").alias("unacknowledged_count"), F.max("last").alias("last"))
    stored = read_if_stored(spark, f"{readings}/status")
    if stored is None:
        stored = spark.createDataFrame([], f"asset_id string, last {_LAST_READING}")
    read = stored.groupBy("asset_id").agg(F.max("last").alias("last"))
    raised = raised.select("asset_id", "alarm_count", "unacknowledged_count", "last.*").drop("alarm_id")
    return raised.join(read.select("asset_id", "last.*"), "asset_id", "full").na.fill(0, ["alarm_count", "unacknowledged_count"])
