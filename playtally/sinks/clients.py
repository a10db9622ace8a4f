"""Clients for external systems. They run on executors, where each task opens its own connections."""

from __future__ import annotations

import http.client
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keys of the two Redis sorted sets that dashboards read.
TOTALS_KEY = "hot:totals"
LAST_SEEN_KEY = "hot:last_ts"

# Posts a JSON body with a timeout in seconds and returns the status code; raises if there is no response.
PostFn = Callable[[str, float], int]
# Sets the total and last-seen timestamp for a batch of items. Returns one result per item: None on
# success, or the exception. Raises if the whole batch fails.
PutFn = Callable[[Sequence[tuple[str, float, int]]], list[Exception | None]]


class Receiver(Protocol):
    """An endpoint that accepts one JSON body per event, over ``in_flight`` concurrent connections per task."""

    in_flight: int

    def connect(self) -> AbstractContextManager[PostFn]: ...


class ScoreStore(Protocol):
    """A key-value store that serves the scores to applications."""

    def connect(self) -> AbstractContextManager[PutFn]: ...


@dataclass(frozen=True)
class HttpReceiver:
    """Posts to a URL over keep-alive connections."""

    url: str
    in_flight: int = 8

    @contextmanager
    def connect(self) -> Iterator[PostFn]:
        parsed_url = urlsplit(self.url)
        target = (parsed_url.path or "/") + (
            f"?{parsed_url.query}" if parsed_url.query else ""
        )
        connection_cls = (
            http.client.HTTPSConnection
            if parsed_url.scheme == "https"
            else http.client.HTTPConnection
        )
        with closing(connection_cls(parsed_url.netloc)) as connection:

            def post(body: str, timeout: float) -> int:
                connection.timeout = timeout
                try:
                    connection.request(
                        "POST",
                        target,
                        body.encode(),
                        {"Content-Type": "application/json"},
                    )
                    response = connection.getresponse()
                    response.read()
                except (OSError, http.client.HTTPException):
                    # Close to reset the connection; the next request reconnects.
                    connection.close()
                    raise
                return response.status

            yield post


@dataclass(frozen=True)
class RedisScoreStore:
    """Stores scores in two Redis sorted sets. Requires the ``redis`` package on the executors.

    Scores are set, not incremented, so task retries are idempotent. Writes are pipelined to reduce round trips.
    """

    url: str
    timeout_seconds: float = 5.0

    @contextmanager
    def connect(self) -> Iterator[PutFn]:
        try:
            import redis
        except ImportError as error:
            raise RuntimeError(
                "publishing scores to Redis needs the 'redis' package"
            ) from error
        with closing(
            redis.Redis.from_url(self.url, socket_timeout=self.timeout_seconds)
        ) as client:

            def put(scores: Sequence[tuple[str, float, int]]) -> list[Exception | None]:
                pipeline = client.pipeline()
                for content_id, total, last_ts in scores:
                    pipeline.zadd(TOTALS_KEY, {content_id: total})
                    pipeline.zadd(LAST_SEEN_KEY, {content_id: last_ts})
                replies = pipeline.execute(raise_on_error=False)
                errors = [
                    reply if isinstance(reply, Exception) else None for reply in replies
                ]
                return [
                    total_error or ts_error
                    for total_error, ts_error in zip(errors[::2], errors[1::2])
                ]

            yield put
