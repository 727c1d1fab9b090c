"""Stream files into a warehouse with exactly-once semantics.

Spark's checkpoint determines which files make up each micro-batch. Each batch is written as one
commit that records the batch ID, so a committed batch that is replayed after a crash is skipped.

The jobs keep their state in warehouse tables instead of Spark's state store. They have no lateness
threshold, so no watermark could evict state, and the store would pin each hot key to a single
task. Table reads are pruned to what a batch needs and processed with the skew-resistant operators.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardloom.sources.replay import FileReplay
from cardloom.sources.transaction import Transaction
from cardloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming folder reader and the function that applies each micro-batch to the warehouse."""

    name: str
    read: Callable[[SparkSession, str], DataFrame]
    apply: Callable[[Transaction, DataFrame], None]

    def start(
        self, folder: str, warehouse: Warehouse, poll_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        Polls every ``poll_interval``; if it is None, processes the available files and stops.
        The checkpoint is stored in the warehouse per epoch, so a reset starts a fresh one.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            run = f"stream:{self.name}"
            if not warehouse.has_run(run, batch_id):
                with warehouse.transaction(run, batch_id) as txn:
                    self.apply(txn, batch_df)

        checkpoint = (
            f"{warehouse.location}/streams/{warehouse.snapshot().epoch}/{self.name}"
        )
        writer = self.read(warehouse.spark, folder).writeStream.foreachBatch(
            commit_batch
        )
        writer = writer.option("checkpointLocation", checkpoint)
        if poll_interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{poll_interval.total_seconds():.3f} seconds"
        ).start()

    def replay(self, files: FileReplay) -> Warehouse:
        """Replay the files one at a time into a new scratch warehouse, restarting halfway."""
        warehouse = Warehouse.scratch(files.spark)
        for max_files in (len(files) // 2, len(files)):
            query = self.start(files.inbox, warehouse, timedelta(0))
            try:
                for _ in islice(files, max_files):
                    query.processAllAvailable()
            finally:
                query.stop()
        return warehouse
