"""fleetrisk: failure-risk analytics for IT device fleets on Apache Spark.

The package turns an asset register, alarm history, service tickets and daily
device metrics into per-asset features, risk scores and dashboard reports, in
batch and over live file feeds.  Every operator is a plain function from
DataFrames to a lazy DataFrame; jobs in :mod:`fleetrisk.jobs` wire them to a
folder of Parquet tables.
"""

__version__ = "0.1.0"
