"""All-time scoreboard: the cumulative message count and last-seen timestamp for each item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from playtally.operators.changelog import last_per_key
from playtally.operators.joins import lookup_join
from playtally.operators.picks import Transform, filter_by_values
from playtally.operators.scores import aggregate_scores
from playtally.schemas import LOG_METADATA, build_schema
from playtally.scratch import cached
from playtally.sinks.clients import ScoreStore
from playtally.sinks.delivery import put_scores
from playtally.sinks.tables import BatchLog, BatchTable, sum_by_key

_TOTAL = build_schema(content_id="string", total="double")
_LAST_SEEN = build_schema(LOG_METADATA, content_id="string", last_ts="long")
_FAILED_WRITE = build_schema(content_id="string", messages="long", error="string")


class Scoreboard:
    """Two keyed score tables, ``totals`` and ``last_ts``, optionally served from a key-value store.

    With a ``store``, an item's scores are committed only after the write to that store succeeds.
    """

    def __init__(
        self, spark: SparkSession, path: str, store: ScoreStore | None = None
    ) -> None:
        self.path, self.store = path, store
        self.totals = BatchTable(
            spark,
            f"{path}/totals",
            _TOTAL,
            sum_by_key(["content_id"], "total"),
            "content_id",
        )
        self.last_seen = BatchTable(
            spark,
            f"{path}/last_ts",
            _LAST_SEEN,
            lambda df: last_per_key(df, ["content_id"]),
            "content_id",
        )
        self.refusals = BatchLog(spark, f"{path}/refusals", _FAILED_WRITE)

    def add(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Update the scores from a batch of events. Return the events whose scores were stored."""
        with cached(aggregate_scores(events)) as deltas:
            if self.store:
                failed_ids = self.refusals.write(
                    self._offer(deltas, batch_id), batch_id
                ).select("content_id")
                deltas = deltas.join(failed_ids, "content_id", "left_anti")
                events = lookup_join(events, failed_ids, ["content_id"], "left_anti")
            self.totals.write(deltas, batch_id)
            self.last_seen.write(deltas, batch_id)
        return events

    def is_empty(self) -> bool:
        """Return True if no batch has been fully committed."""
        return self.last_seen.next_batch() == 0

    def read(self) -> DataFrame:
        """Return one row per item with its ``total`` and ``last_ts``."""
        return self._scores().select("content_id", "total", "last_ts")

    def _scores(
        self, before: int | None = None, row_filter: Transform | None = None
    ) -> DataFrame:
        return self.totals.read(before, row_filter).join(
            self.last_seen.read(before, row_filter), "content_id"
        )

    def _offer(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Write the updated scores of changed items to the store and return the rows that failed."""
        previous_scores = self._scores(batch_id, filter_by_values(deltas, "content_id"))
        combined_df = deltas.withColumn(
            "messages", col("total").cast("long")
        ).unionByName(previous_scores, allowMissingColumns=True)
        scores = combined_df.groupBy("content_id").agg(
            F.sum("total").alias("total"),
            max_by("last_ts", struct(*LOG_METADATA.names)).alias("last_ts"),
            F.sum("messages").alias("messages"),
        )
        results = scores.withColumn("error", put_scores(self.store))
        return results.filter(col("error").isNotNull())
