"""Consumer identity, checkpointing and state management for streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtally.operators.picks import Transform
from playtally.scratch import scratch_scope
from playtally.sinks.tables import BatchTable
from playtally.sources.topics import Topic, repartition_for_parsing
from playtally.storage import Location

# A ``foreachBatch`` callback that takes a micro-batch and its batch ID.
BatchProcessor = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Consumer:
    """A named consumer with its own checkpoint and state.

    Reusing a ``progress`` directory and ``name`` resumes from the last checkpoint. A new name replays
    the topic from its starting position, which is how a sink is backfilled.
    """

    progress: str
    name: str = "default"
    # If true, trigger a micro-batch every ``interval``; otherwise process the available data and stop.
    continuous: bool = False
    interval: str = "10 seconds"

    @property
    def folder(self) -> str:
        """The directory containing this consumer's checkpoint and state."""
        return f"{self.progress}/{self.name}"

    def stage(self, name: str) -> Consumer:
        """Return a consumer for one stage of a streaming pipeline. Each stage has its own checkpoint."""
        return replace(self, name=f"{self.name}/{name}")

    def subscribe(
        self, spark: SparkSession, topic: Topic, role: str = "source"
    ) -> DataFrame:
        """Read ``topic`` as a streaming DataFrame."""
        return topic.stream(spark, f"{self.folder}/start/{role}")

    def state(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        combine: Transform | None = None,
        sort_key: str | None = None,
    ) -> BatchTable:
        """Return a table for cross-batch state, stored alongside the checkpoint rather than on executors."""
        return BatchTable(
            spark, f"{self.folder}/state/{name}", schema, combine, sort_key
        )

    def begin_run(self, spark: SparkSession) -> int:
        """Record a new run of this consumer and return its 1-based run number."""
        run_number = len(Location(spark, f"{self.folder}/runs").names("run-")) + 1
        Location(spark, f"{self.folder}/runs/run-{run_number}").write_text(
            datetime.now(UTC).isoformat()
        )
        return run_number

    def claim(self, spark: SparkSession, output_paths: Iterable[str]) -> None:
        """Register this consumer as the sole writer of ``output_paths``.

        Sinks skip batch IDs they have already seen, and every consumer starts at batch 0. A second
        writer to the same directory would silently lose rows, so it is rejected with a ``ValueError``.
        """
        consumer_id = Location(spark, f"{self.folder}/identity").text_or_create(
            uuid.uuid4().hex
        )
        for path in output_paths:
            if (
                Location(spark, f"{path}/_writer").text_or_create(consumer_id)
                != consumer_id
            ):
                raise ValueError(
                    f"{path} is written by another consumer; give {self.name!r} a new folder"
                )

    def follow(
        self,
        spark: SparkSession,
        topic: Topic,
        processor: BatchProcessor,
        output_paths: Iterable[str],
    ) -> StreamingQuery:
        """Pass each micro-batch of raw messages from ``topic`` to ``processor``, which writes to ``output_paths``."""
        stream = self.subscribe(spark, topic)
        return self.run(
            stream,
            lambda messages, batch_id: processor(
                repartition_for_parsing(messages), batch_id
            ),
            output_paths,
        )

    def run(
        self,
        stream: DataFrame,
        processor: BatchProcessor,
        output_paths: Iterable[str],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``processor`` on each micro-batch. Blocks until done unless ``continuous``."""

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                processor(batch, batch_id)

        self.claim(stream.sparkSession, output_paths)
        trigger = (
            {"processingTime": self.interval}
            if self.continuous
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_with_cleanup)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        if not self.continuous:
            query.awaitTermination()
        return query
