"""The storage interface that jobs write to."""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame


class Batch(NamedTuple):
    """An idempotency key that lets a store detect a replayed write.

    Batch numbers increase monotonically per writer. Streams use their query id and batch number; a
    one-off increment needs only a writer name.
    """

    writer: str
    number: int = 0


class Store(Protocol):
    """A table or collection. Each write returns False if it was skipped as a replayed batch."""

    def append(self, rows: DataFrame, batch: Batch | None = None) -> bool:
        """Append rows, preserving existing data."""

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> bool:
        """Overwrite the store's contents with the given rows."""

    def upsert(
        self, rows: DataFrame, batch: Batch | None = None, *, keys: Sequence[str]
    ) -> bool:
        """Insert rows, replacing existing rows that have the same keys."""

    def read(self) -> DataFrame:
        """Return the store's current contents."""
