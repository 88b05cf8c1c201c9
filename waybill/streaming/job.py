"""Base class for streaming jobs.

Source rows can arrive weeks late and must not be dropped, so no watermark could safely evict state.
The jobs therefore keep no state on executors. Each aggregates its micro-batch and merges the result
into stored tables under the batch id, which makes replaying a batch after a restart idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.storage import Store


class StreamJob(ABC):
    """A streaming job that maintains the tables under `<store>/live/<name>`."""

    name: str

    def __init__(self, rows: DataFrame, store: Store):
        self.rows = rows
        self.store = store
        self.spark = store.spark

    def path(self, table: str) -> str:
        return f"{self.store.path('live', self.name)}/{table}"

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A restart may replay the last batch with the same id."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` or, if unset, `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start().awaitTermination()
        return self.current()
