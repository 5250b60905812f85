"""Write a stream to a store with exactly-once semantics.

A micro-batch's writes and its batch id are committed atomically. If Spark replays a batch
after a restart, its id is already committed and the store is left unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthfeed.plans.compaction import stage_compaction
from hearthfeed.schema.tables import Table
from hearthfeed.sources.store import Transaction, Snapshot, Store

BatchHandler = Callable[[Transaction, DataFrame], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler, `step`, that stages each micro-batch in a transaction.

    A running stream is its store's only writer, so every `compact_every` batches it also compacts the small files
    of the tables listed in `appended`.
    """

    name: str
    rows: DataFrame
    step: BatchHandler
    appended: tuple[Table, ...] = ()
    output_mode: str = "append"
    compact_every: int = 100

    def start(
        self, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job with a trigger interval such as '1 minute', or else an `availableNow` trigger."""

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            txn = Store(spark, store.root).begin()
            # Batch ids restart with a new checkpoint, which also has a new query id.
            progress = {
                "query": spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                "batch": batch_id,
            }
            if txn.marks.get(f"stream:{self.name}") == progress:
                # Already committed, but the batch must still be consumed to update Spark's state store.
                batch.write.format("noop").mode("append").save()
                return
            self.step(txn, batch)
            if (batch_id + 1) % self.compact_every == 0:
                stage_compaction(txn, self.appended)
            txn.marks[f"stream:{self.name}"] = progress
            txn.commit()

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            commit_batch
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=self.checkpoint(store))

    def catch_up(self, store: Store) -> Snapshot:
        """Process all available data, then stop and return the store's snapshot."""
        self.start(store).awaitTermination()
        return store.snapshot()

    def checkpoint(self, store: Store) -> str:
        return f"{store.root}/_checkpoints/{self.name}"
