"""Deliver rows to external systems and record each outcome. Failures are logged, not retried."""

import logging
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from playtally.functions.json_fields import to_json_object
from playtally.schemas import (
    LOG_METADATA,
    LOG_POSITION,
    OUTBOUND,
    select_fields,
    build_schema,
)
from playtally.sinks.clients import PostFn, Receiver, ScoreStore
from playtally.sinks.tables import BatchLog

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POST_TIMEOUT_SECONDS = 2.0
SCORES_PER_ROUND_TRIP = 1000
# Value of the ``source`` field in every request body.
BODY_SOURCE = "fanout"
# Delivery outcomes.
SENT, FAILED = "sent", "failed"

DELIVERY = build_schema(
    select_fields(LOG_METADATA, *LOG_POSITION),
    OUTBOUND,
    outcome="string",
    error="string",
)


def post_bodies(receiver: Receiver) -> Column:
    """Post each row of ``build_outbound_bodies``. The column is null on success, or the error message.

    Each task uses concurrent connections. Within a task, rows with the same event id are sent in order on one of them.
    """

    def post_sequentially(post: PostFn, rows: list[dict]) -> None:
        for row in rows:
            try:
                post(row["body"], POST_TIMEOUT_SECONDS)
            except Exception as error:
                row["error"] = _log_error(
                    error,
                    f"post of partition {row['log_partition']} offset {row['log_offset']}",
                )

    @arrow_udf("string")
    def post_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with ExitStack() as stack, ThreadPoolExecutor(receiver.in_flight) as pool:
            post_fns = [
                stack.enter_context(receiver.connect())
                for _ in range(receiver.in_flight)
            ]
            for batch in batches:
                rows = batch.to_pylist()
                rows_by_connection = [
                    [row for row in rows if row["connection"] == i]
                    for i in range(len(post_fns))
                ]
                list(pool.map(post_sequentially, post_fns, rows_by_connection))
                yield pa.array([row.get("error") for row in rows], pa.string())

    connection_id = pmod(
        xxhash64(coalesce("id", "log_offset")), lit(receiver.in_flight)
    ).alias("connection")
    # Mark the UDF nondeterministic so that the optimizer never duplicates or reorders the calls.
    return post_all.asNondeterministic()(struct(*LOG_POSITION, "body", connection_id))


def put_scores(store: ScoreStore) -> Column:
    """Batch-write ``content_id``, ``total`` and ``last_ts``. The column is null on success, or the error message."""

    @arrow_udf("string")
    def put_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with store.connect() as put:
            for batch in batches:
                for offset in range(0, len(batch), SCORES_PER_ROUND_TRIP):
                    scores = [
                        tuple(row.values())
                        for row in batch.slice(
                            offset, SCORES_PER_ROUND_TRIP
                        ).to_pylist()
                    ]
                    try:
                        errors = put(scores)
                    except Exception as error:
                        errors = [error] * len(scores)
                    results = [
                        error and _log_error(error, f"put of {key}")
                        for error, (key, *_) in zip(errors, scores)
                    ]
                    yield pa.array(results, pa.string())

    return put_all.asNondeterministic()(struct("content_id", "total", "last_ts"))


def _log_error(error: Exception, operation: str) -> str:
    message = f"{type(error).__name__}: {error}"
    logging.getLogger(__name__).warning("%s failed: %s", operation, message)
    return message


def build_outbound_bodies(events: DataFrame) -> DataFrame:
    """Return each event's log position, ``OUTBOUND`` fields and serialized JSON ``body``."""
    outbound_df = events.withColumn("source", lit(BODY_SOURCE)).select(
        *LOG_POSITION, *OUTBOUND.names
    )
    return outbound_df.withColumn("body", to_json_object(*OUTBOUND.names))


class Outbox:
    """Posts events to a receiver and records the outcome of each request.

    A batch whose outcomes are committed is never posted again. A task that fails midway resends its
    requests on retry, so receivers should treat an event's ``id`` as an idempotency key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        receiver: Receiver,
        connections: int | None = None,
    ) -> None:
        self.path = path
        self.receiver = receiver
        self.connections = connections
        self._outcomes = BatchLog(spark, path, DELIVERY)

    def post(self, events: DataFrame, batch_id: int) -> None:
        """Post one body per event. A response with any status counts as ``sent``; no response counts as ``failed``."""
        bodies = build_outbound_bodies(events)
        if self.connections:
            bodies = bodies.repartition(self.connections)
        results = bodies.withColumn("error", post_bodies(self.receiver))
        outcome = when(col("error").isNull(), SENT).otherwise(FAILED)
        self._outcomes.write(results.withColumn("outcome", outcome), batch_id)

    def read(self) -> DataFrame:
        """Read the recorded outcomes, one row per request, without sending any requests."""
        return self._outcomes.read()
