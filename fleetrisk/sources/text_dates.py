"""Import of fleet tables that store their dates and times as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.sources.schemas import SCHEMAS
from fleetrisk.sources.tables import with_typed_dates, write_dataset


def date_columns(name: str) -> list[str]:
    """The declared date and timestamp columns of table ``name``."""
    return [f.name for f in SCHEMAS[name].fields if f.dataType.simpleString() in ("date", "timestamp")]


def _summary(df: DataFrame, name: str) -> DataFrame:
    """One row per date or timestamp column: rows, nulls, distinct values, earliest and latest."""
    columns = date_columns(name)
    measures = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count("*").alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_count"),
            F.count_distinct(c).alias("distinct_count"), F.min(c).cast("timestamp").alias("earliest"), F.max(c).cast("timestamp").alias("latest"),
        )
        for c in columns
    ]
    return df.agg(F.array(*measures).alias("columns")).selectExpr("inline(columns)")


def import_text_dated(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table to ``folder`` with typed dates and times, all rows and other values as they were.

    Returns what the date and timestamp columns of the written tables hold, one row each.
    Unreadable text is an error naming its table and column.
    """
    summaries = []
    for name, df in tables.items():
        path = write_dataset(with_typed_dates(df, SCHEMAS[name], name), folder, name)
        summaries.append(_summary(df.sparkSession.read.parquet(path), name))
    return reduce(DataFrame.unionAll, summaries)
