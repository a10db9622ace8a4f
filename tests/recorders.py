"""A receiver or score store that writes down what tasks hand to it."""

import json
import os
import sys
import threading
import uuid
from contextlib import contextmanager
from pathlib import Path

from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingClient:
    in_flight = 1

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        folder.mkdir(parents=True)

    @contextmanager
    def connect(self):
        with open(self.folder / uuid.uuid4().hex, "w", buffering=1) as record:
            yield lambda *arguments: record.write(json.dumps(arguments) + "\n")

    def calls(self) -> list[list]:
        return [
            json.loads(line)
            for path in self.folder.iterdir()
            for line in path.read_text().splitlines()
        ]


class RecordingStore(RecordingClient):
    """Takes all scores. Each call is one round trip."""

    @contextmanager
    def connect(self):
        with RecordingClient.connect(self) as record:

            def put(scores):
                record(*scores)
                return [None] * len(scores)

            yield put


class BarrierReceiver(RecordingClient):
    """Answers a connection's first post only once every connection has one in flight, and fails the id 7."""

    in_flight = 4

    @contextmanager
    def connect(self):
        waits = [
            vars(self).setdefault(
                "meeting", threading.Barrier(self.in_flight, timeout=20)
            )
        ]
        with RecordingClient.connect(self) as record:

            def post(body, timeout):
                if waits:
                    waits.pop().wait()
                if json.loads(body)["id"] == 7:
                    raise TimeoutError
                record(body, timeout)

            yield post


class CrashOnceClient(RecordingClient):
    """Takes its worker process down after the first call of every task's first attempt."""

    @contextmanager
    def connect(self):
        with RecordingClient.connect(self) as record:

            def call(*arguments):
                record(*arguments)
                if TaskContext.get().attemptNumber() == 0:
                    os._exit(1)

            yield call
