"""Fewer, larger files for the past days of a live table.

Streams append a few small files to a day with every batch. Packing a day means
writing its rows anew and then replacing its files, which Parquet folders can't do
in one step. So the packed rows first go to a folder beside the table. Once they are
complete and checked, that folder is marked as ready, and only then do they replace
the day. Whoever next writes to the table first completes a replacement that broke
off, which makes it safe to stop at any time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.session import cut_lineage
from fleetrisk.sources.tables import read_if_stored

FILE_BYTES = 128 << 20
DAY = "batch_date"
READY, REPLACED = "_READY", "_REPLACED"


def _storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _mark(spark: SparkSession, folder: str, name: str) -> None:
    fs, place = _storage(spark, f"{folder}/{name}")
    fs.create(place).close()


def _packed_folder(target: str) -> str:
    return target.rstrip("/") + "-packed"


def _replace_days(spark: SparkSession, target: str, packed: str) -> None:
    """Put the packed days in the place of the table's own; doing so again changes nothing."""
    rows = spark.read.parquet(packed).repartition(DAY, F.col("_metadata.file_name"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(target)
    _mark(spark, packed, REPLACED)


def finish_packing(spark: SparkSession, target: str) -> None:
    """Complete a replacement that broke off. To be called before anything is written to the table."""
    fs, place = _storage(spark, _packed_folder(target))
    for run in fs.listStatus(place) if fs.exists(place) else []:
        folder = run.getPath().toString()
        ready, replaced = (fs.exists(_storage(spark, f"{folder}/{name}")[1]) for name in (READY, REPLACED))
        if ready and not replaced:
            _replace_days(spark, target, folder)


def day_contents(table: DataFrame) -> DataFrame:
    """Per day: rows, data files, their bytes, and a sum over all values that doesn't depend on the order."""
    values = F.xxhash64(*table.columns).cast("decimal(38,0)")
    files = table.groupBy(DAY, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).agg(F.count("*").alias("rows"), F.sum(values).alias("values"))
    return files.groupBy(DAY).agg(F.sum("rows").alias("row_count"), F.count("*").alias("files"), F.sum("size").alias("bytes"), F.sum("values").alias("values"))


def pack_days(spark: SparkSession, target: str, before: str, file_bytes: int = FILE_BYTES) -> DataFrame | None:
    """Rewrite the days before ``before`` with one file for each ``file_bytes`` of data.

    Returns ``batch_date, row_count, files_before, files_after`` for each of these
    days, or None if the table isn't stored yet. A day that has no file too many
    is left as it is. Not to be run while a stream writes to the table.
    """
    finish_packing(spark, target)
    stored = read_if_stored(spark, target)
    if stored is None:
        return None
    old = stored.where(F.col(DAY) < F.lit(before).cast("date"))
    found = cut_lineage(day_contents(old).withColumn("wanted", F.least("files", F.ceil(F.col("bytes") / file_bytes))))
    crowded = found.where("files > wanted")
    if not crowded.isEmpty():
        packed = f"{_packed_folder(target)}/{uuid.uuid4().hex}"
        part = F.pmod(F.xxhash64(*stored.columns), F.col("wanted"))
        old.join(crowded.select(DAY, "wanted"), DAY).repartition(DAY, part).select(*stored.columns).write.partitionBy(DAY).parquet(packed)
        copied = day_contents(spark.read.parquet(packed).select(*stored.columns))
        same = [DAY, "row_count", "values"]
        if not crowded.select(*same).exceptAll(copied.select(*same)).isEmpty():
            raise ValueError(f"rows changed while packing {target}; the table was left as it is")
        _mark(spark, packed, READY)
        _replace_days(spark, target, packed)
        fs, place = _storage(spark, packed)
        fs.delete(place, True)
    now = day_contents(spark.read.parquet(target).where(F.col(DAY) < F.lit(before).cast("date")))
    counts = found.select(DAY, "row_count", F.col("files").alias("files_before"))
    return cut_lineage(counts.join(now.select(DAY, F.col("files").alias("files_after")), DAY))
