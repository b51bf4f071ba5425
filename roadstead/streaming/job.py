"""Base class for streaming jobs with checkpointing and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadstead.settings import DEFAULTS, Settings
from roadstead.sources.files import HadoopPath
from roadstead.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Streams from the ``source`` directory, checkpointing to ``live/<name>`` in the warehouse."""

    name: str

    def __init__(
        self, warehouse: Warehouse, source: str, settings: Settings = DEFAULTS
    ) -> None:
        self.warehouse = warehouse
        self.source = source
        self.settings = settings

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume with a trigger ``interval`` like "1 minute", or else ``availableNow``."""
        HadoopPath(self.warehouse.spark, self.source).require()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = self.warehouse.location / f"live/{self.name}/checkpoint"
        writer = self.stream().writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.option("checkpointLocation", checkpoint.path).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming input DataFrame."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as Spark replays it after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current stored output."""
