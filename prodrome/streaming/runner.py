"""Run streaming queries with checkpointing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from prodrome.sources.store import VersionedStore

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class StreamRunner:
    """Run a streaming query, checkpointed under ``name`` in the store.

    If ``poll_seconds`` is ``None``, the query processes all available data and stops. Otherwise it polls for new
    files at that interval until it is stopped.
    """

    store: VersionedStore
    name: str
    poll_seconds: int | None = None

    def run(self, writer: DataStreamWriter) -> None:
        """Start a query whose sink is already configured, and block until it terminates."""
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        query = writer.option(
            "checkpointLocation", f"{self.store.root}/checkpoints/{self.name}"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        output_mode: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> None:
        """Run a stream in the given output mode, calling ``batch_fn`` with each micro-batch and its ID."""
        self.run(stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_fn))
