"""Stub receivers and score stores for dry runs and fault injection. They open no connections."""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark import cloudpickle

from playtally.sinks.clients import PostFn, PutFn

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class AcceptingReceiver:
    """Returns HTTP 200 for every request."""

    in_flight = 1

    def connect(self) -> AbstractContextManager[PostFn]:
        return nullcontext(self.post)

    def post(self, body: str, timeout: float) -> int:
        return 200


class UnreliableReceiver(AcceptingReceiver):
    """Simulates failures by event id suffix: connection refused for 00, timeout for 01 and HTTP 500 for 02."""

    def post(self, body: str, timeout: float) -> int:
        event_id = json.loads(body)["id"]
        suffix = "" if event_id is None else f"{abs(event_id):02d}"[-2:]
        if suffix == "00":
            raise ConnectionRefusedError("connection refused")
        if suffix == "01":
            raise TimeoutError(f"no answer within {timeout} s")
        return 500 if suffix == "02" else 200


@dataclass(frozen=True)
class DeviceRejectingReceiver(AcceptingReceiver):
    """Simulates a connection reset for every event from the given device."""

    device: str

    def post(self, body: str, timeout: float) -> int:
        if json.loads(body)["device"] == self.device:
            raise ConnectionResetError("connection reset")
        return 200


@dataclass(frozen=True)
class FailingScoreStore:
    """Simulates an unavailable shard by failing writes for item ids with any of the given suffixes."""

    endings: tuple[str, ...]

    def connect(self) -> AbstractContextManager[PutFn]:
        return nullcontext(self.put)

    def put(self, scores: Sequence[tuple[str, float, int]]) -> list[Exception | None]:
        error = ConnectionRefusedError("shard unavailable")
        return [
            error if content_id.endswith(self.endings) else None
            for content_id, *_ in scores
        ]
