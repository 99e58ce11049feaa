"""Jobs about incidents and about devices missing from the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.jobs import common as C
from fleetrisk.operators import incidents as I
from fleetrisk.session import cut_lineage, new_run_dir
from fleetrisk.sources import quarantine as Q
from fleetrisk.sources.tables import read_if_stored, table_path


def alarm_episodes(spark: SparkSession, root: str, minutes: int = 15) -> DataFrame:
    """Each device's alarm floods as episodes, one row each."""
    return I.alarm_episodes(C.alarms(spark, root), minutes)


def alarm_ticket_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Which kinds of alarm lead to tickets, how urgent these are and how long they take."""
    return I.alarm_ticket_outcomes(C.alarms(spark, root), C.tickets(spark, root))


def unregistered_devices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Devices that the register lacks, with their rows per table; the rows are written to a quarantine folder."""
    assets = C.assets(spark, root)
    stored = {name: read_if_stored(spark, table_path(root, name)) for name in Q.SOURCES}
    tables = {name: df for name, df in stored.items() if df is not None}
    devices = cut_lineage(Q.unregistered_devices(tables, assets))
    Q.set_aside(tables, devices, out_root or new_run_dir(spark, "quarantine"))
    return devices
