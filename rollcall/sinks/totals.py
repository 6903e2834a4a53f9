"""Incrementally updated totals per country."""

from pyspark.sql import DataFrame

from rollcall.operators.summary import add_up
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.store import Batch


def merge_totals(table: FolderTable, increment: DataFrame, batch: Batch) -> bool:
    """Merge rows from ``to_signed_totals`` into the stored totals, reading no other data. Idempotent per batch."""
    if table.exists():
        increment = increment.unionByName(table.read().select(*increment.columns))
    return table.replace(add_up(increment), batch)
