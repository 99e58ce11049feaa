"""Read and write the named Parquet tables of a fleet dataset.

A dataset is a folder (any Hadoop URI) holding one Parquet table per name,
``<root>/<name>.parquet``.  Reading conforms the table to its declared schema:
the declared columns are selected and cast, NaN in double columns becomes NULL
(Spark orders NaN above every number, which would make a NaN probability the
most urgent), and a missing required column raises an error naming it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fleetrisk.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS
from fleetrisk.sources.versions import complete_version, current_version, new_version


class MissingColumnError(ValueError):
    """A table lacks a column its schema declares."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in dataset ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(c: Column) -> Column:
    """NaN as NULL, other values unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


#: How dates and times look in tables that store them as text, in UTC.
TEXT_FORMS = {"date": r"^\d{4}-\d\d-\d\d$", "timestamp": r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$"}


def with_typed_dates(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """``df`` with declared dates and timestamps that are stored as text turned into such.

    Text is read as UTC whatever the session's time zone. Text that is no date or time
    fails when it is read, with an error that names the table and column.
    """
    typed = {}
    for f in schema.fields:
        kind = f.dataType.simpleString()
        if kind in TEXT_FORMS and f.name in df.columns and df.schema[f.name].dataType == T.StringType():
            text = F.col(f.name)
            value = F.when(text.rlike(TEXT_FORMS[kind]), (F.concat(text, F.lit("Z")) if kind == "timestamp" else text).try_cast(kind))
            problem = F.raise_error(F.concat(F.lit(f"{table}.{f.name} holds text that is no {kind}: "), text)).cast(kind)
            typed[f.name] = F.when(text.isNotNull(), F.coalesce(value, problem))
    return df.withColumns(typed) if typed else df


def conform(df: DataFrame, schema: T.StructType, optional: tuple[str, ...] = (), table: str = "table") -> DataFrame:
    """Select the declared columns with their declared types.

    Missing optional columns become typed NULLs; missing required ones raise
    :class:`MissingColumnError`.  Doubles have NaN turned into NULL.
    """
    df = with_typed_dates(df, schema, table)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise MissingColumnError(f"{table} is missing declared column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def check_columns(df: DataFrame, name: str) -> None:
    """Raise if ``df`` lacks a required declared column of table ``name``, or has the wrong type."""
    schema = SCHEMAS[name]
    optional = OPTIONAL_COLUMNS.get(name, ())
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in types and f.name not in optional]
    if missing:
        raise MissingColumnError(f"{name} is missing declared column(s): {', '.join(missing)}")
    wrong = [
        f"{f.name} ({types[f.name].simpleString()}, expected {f.dataType.simpleString()})"
        for f in schema.fields
        if f.name in types and not _compatible(types[f.name], f.dataType)
    ]
    if wrong:
        raise MissingColumnError(f"{name} has column(s) of the wrong type: {', '.join(wrong)}")


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    numeric = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    if isinstance(declared, T.LongType) and isinstance(actual, numeric):
        return True
    if isinstance(declared, T.DoubleType) and isinstance(actual, (T.FloatType, T.DecimalType) + numeric):
        return True
    if isinstance(declared, T.TimestampType) and isinstance(actual, T.TimestampNTZType):
        return True
    if isinstance(declared, (T.TimestampType, T.DateType)) and isinstance(actual, T.StringType):
        return True
    return False


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as stored, in its newest version if it has several, with the session pinned to UTC."""
    # Timestamps are UTC instants and days are UTC days throughout.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    path = table_path(root, name)
    return spark.read.parquet(current_version(spark, path) or path)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, in its newest version if it has several, or None if there is none or its folder holds no file."""
    try:
        return spark.read.parquet(current_version(spark, path) or path)
    except AnalysisException as exc:
        if any(m in str(exc) for m in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read table ``name`` from dataset ``root`` conformed to its declared schema."""
    raw = read_raw(spark, root, name)
    if validate:
        check_columns(raw, name)
    return conform(raw, SCHEMAS[name], OPTIONAL_COLUMNS.get(name, ()), name)


def has_columns(spark: SparkSession, root: str, name: str, columns) -> bool:
    """Whether the stored table has every one of ``columns`` (reads the footer only)."""
    stored = set(read_raw(spark, root, name).columns)
    return all(c in stored for c in columns)


def write_dataset(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace table ``name`` under ``root`` with ``df``, which may read the old one; returns the path written.

    :func:`read_if_stored` gives the new table once it is complete, and the old one until then.
    """
    spark = df.sparkSession
    path = new_version(spark, table_path(root, name))
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    complete_version(spark, path)
    return path
