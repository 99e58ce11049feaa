"""Row numbers in a global order without a single-task window.

A window with no ``partitionBy`` sorts the whole table in one task.  Instead,
rows are range-partitioned on the order (Spark samples the keys so the ranges
are balanced even when values are skewed), sorted within each partition and
tagged with ``monotonically_increasing_id``, whose upper bits are the partition
index and lower bits the position in it.  The tagged rows are checkpointed so
every later read sees the same tags.  Per-partition counts, a table with at most
(partitions x groups) rows, give each partition's offset; a broadcast join adds
it back.  The result is 1, 2, 3, ... within each group of ``by`` in the order of
``order_cols``, independent of the input partitioning as long as the order is
total (end the order with a unique key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.session import cut_lineage

_LOW_BITS = 33


def seeded_key(seed: int, *cols: str) -> Column:
    """A pseudo-random sort key decided only by the seed and the given columns."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def spread(df: DataFrame, *keys: str, counted: DataFrame | None = None, partition_rows: int = 250_000) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` into the more partitions the more rows there are; a table that fits one stays as it is.

    With a fixed number of partitions, the memory of a task would grow with the table.
    ``counted`` is the stored table that ``df`` was made from, if ``df`` takes work to count.
    """
    # Counting reads no column of a stored table.
    needed = -(-(df if counted is None else counted).count() // partition_rows)
    return df if needed <= 1 else df.repartition(max(needed, df.sparkSession.sparkContext.defaultParallelism), *keys)


def sequence_number(df: DataFrame, order_cols: list, by: list[str] | None = None, out: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``by`` group in ``order_cols`` order.

    ``by`` must have few distinct values (class labels, strata): the offset
    table holds one row per partition and group and is broadcast.
    """
    by = list(by or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(c) for c in by], *[F.col(c) if isinstance(c, str) else c for c in order_cols]]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = cut_lineage(ranged.withColumn("_rid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftrightunsigned("_rid", _LOW_BITS))
    stats = tagged.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    w = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1) if by else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).select(
        F.col("_part").alias("_o_part"), *[F.col(b).alias(f"_o_{b}") for b in by], "_before", "_first"
    )
    # Null-safe on the group columns, so a NULL group keeps its rows.
    cond = F.col("_part") == F.col("_o_part")
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"_o_{b}"))
    joined = tagged.join(F.broadcast(offsets), cond)
    seq = (F.col("_before") + (F.col("_rid") - F.col("_first")) + F.lit(1)).cast("long")
    return joined.withColumn(out, seq).drop("_rid", "_part", "_o_part", *[f"_o_{b}" for b in by], "_before", "_first")
