"""Redrive repaired messages from the quarantine table to the accepted table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.redrive import repair_quarantined_messages
from rollcall.schemas import POSITION_COLUMNS
from rollcall.sinks.folder import FolderTable


def redrive_repairable_messages(quarantine: FolderTable, accepted: FolderTable) -> None:
    """Append repaired messages to ``accepted``, then remove them from ``quarantine``.

    The job that writes to both tables must be stopped first. After a crash between the two writes,
    a rerun appends no duplicates and completes the removal.
    """

    def read_pending_messages() -> DataFrame:
        redriven = accepted.read().filter(F.isnotnull("donor_offset"))
        quarantined = quarantine.read()
        return quarantined.join(
            redriven.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_anti"
        ).select(*quarantined.columns)

    accepted.append(
        repair_quarantined_messages(read_pending_messages(), accepted.read())
    )
    quarantine.replace(read_pending_messages())
