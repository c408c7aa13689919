"""Run a stream into a warehouse with exactly-once semantics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climbout.schemas import Table
from climbout.session import STREAM_DEFAULTS, set_defaults
from climbout.sources.warehouse import TableFiles, Warehouse, write_partitioned

FILES_PER_BATCH = 10_000
BACKFILL_ROUNDS = 3


@dataclass(frozen=True)
class Stream:
    """A stream from an inbox directory to warehouse tables.

    Attributes:
        name: Identifies the stream's checkpoint and progress in the warehouse.
        source: The declared schema of the input files.
        write: Writes the next version of the stream's tables for one micro-batch, without publishing.
        prepare: The streaming transformation, whose state is managed by Spark.

    A micro-batch's tables and its batch ID are published atomically. Spark replays a batch that it has
    not checkpointed as complete, and the stored ID shows whether that batch was already published.
    """

    name: str
    source: Table
    write: Callable[[Warehouse, DataFrame], Mapping[str, TableFiles]]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self,
        warehouse: Warehouse,
        inbox: str,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Poll the inbox at the interval ``every``; if omitted, process the available files and stop."""
        set_defaults(warehouse.spark, STREAM_DEFAULTS)
        stream_df = (
            warehouse.spark.readStream.schema(self.source.ddl)
            .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
            .option("maxFileAge", "36500d")
            .parquet(inbox)
        )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            snapshot = Warehouse(warehouse.spark, warehouse.root)
            if batch_id > snapshot.last_batch(self.name):
                snapshot.publish(self.write(snapshot, batch), {self.name: batch_id})
            elif batch_id == snapshot.last_batch(self.name):
                # Spark commits a batch's state only if the batch is consumed.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint of {self.name} is behind its tables"
                )

        writer = (self.prepare(stream_df) if self.prepare else stream_df).writeStream
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            writer.outputMode("update")
            .option(
                "checkpointLocation", warehouse.folder.path(self._folder("checkpoint"))
            )
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )

    def catch_up(self, warehouse: Warehouse, inbox: str) -> Warehouse:
        """Process all new files in the inbox and return the updated warehouse."""
        self.start(warehouse, inbox).awaitTermination()
        return Warehouse(warehouse.spark, warehouse.root)

    def backfill(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        arrival_key: Column,
        num_rounds: int = BACKFILL_ROUNDS,
    ) -> Warehouse:
        """Backfill a new stream from an existing table in several rounds, stopping the query after each.

        Rows with the same ``arrival_key`` are processed in the same round. The stream's own inbox is used,
        so later files can be added there. Calling this again resumes an interrupted backfill.
        """
        folder = warehouse.folder
        pending_dir = self._folder("waiting")
        inbox = self._folder("inbox")
        if not folder.exists(pending_dir):
            landing_dir = self._folder(f"landing-{uuid.uuid4().hex}")
            bucketed_df = df.withColumn(
                "wave", F.pmod(F.xxhash64(arrival_key), num_rounds)
            )
            write_partitioned(bucketed_df, "wave", folder.path(landing_dir))
            if not folder.children(landing_dir):
                # An empty file still triggers a micro-batch, which creates the stream's tables.
                df.write.parquet(folder.path(f"{landing_dir}/wave=0"))
            folder.move(landing_dir, pending_dir)

        pending_rounds = folder.children(pending_dir)
        for round_dir in pending_rounds:
            folder.move(f"{pending_dir}/{round_dir}", f"{inbox}/{round_dir}")
            warehouse = self.catch_up(warehouse, folder.path(inbox))
        return (
            warehouse
            if pending_rounds
            else self.catch_up(warehouse, folder.path(inbox))
        )

    def _folder(self, name: str) -> str:
        return f"_streams/{self.name}/{name}"
