"""Parquet stores partitioned by event date."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sinks.files import DATE_COLUMN, write_staging
from playtally.sinks.tables import empty_frame
from playtally.storage import Location, ManagedFolders

_DAY_PREFIX = f"{DATE_COLUMN}="


class _DatePartitionedStore:
    """Base class for stores laid out as ``event_date=<day>/part=<name>``. ``schema`` includes the date column."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def _add_parts(self, df: DataFrame, part: str) -> list[str]:
        """Write ``df`` as the named part of each date partition, skipping existing parts. Return its dates."""
        staging = write_staging(
            df.select(*self.schema.names), f"{self.path}/{part}", by_date=True
        )
        staging_dirs = ManagedFolders()
        staging_dirs.add(staging.path)
        days = [name.removeprefix(_DAY_PREFIX) for name in staging.names(_DAY_PREFIX)]
        for day in days:
            if not Location(self.spark, self._folder(day, part)).exists():
                Location(self.spark, f"{staging.path}/{_DAY_PREFIX}{day}").move_to(
                    self._folder(day, part)
                )
        staging_dirs.remove(self.spark)
        return days

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _folder(self, day: str, part: str) -> str:
        return f"{self.path}/{_DAY_PREFIX}{day}/part={part}"


class DailyArchive(_DatePartitionedStore):
    """An append-only store that any Parquet reader can open.

    A replayed batch writes only the date partitions that earlier attempts missed, so every row is written
    exactly once.
    """

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows to their date partitions."""
        self._add_parts(df, f"batch-{batch_id:010d}")

    def read(self) -> DataFrame:
        """Read all rows in the archive."""
        return self._read(
            [self.path] if Location(self.spark, self.path).exists() else []
        )


class VersionedDailyStore(_DatePartitionedStore):
    """A store that can atomically overwrite or drop multiple date partitions.

    A versioned manifest maps each date to its current part. A revision writes new parts, then commits the
    next manifest. Unreferenced parts are then archived under ``_superseded``, which Parquet readers
    skip, so any reader sees the current rows between revisions. Archived files are never deleted.
    """

    def days(self) -> dict[str, str]:
        """Return the current path of each partition, keyed by ISO date."""
        return {
            day: self._folder(day, part) for day, part in self._manifest()[1].items()
        }

    def exists(self) -> bool:
        """Return whether any revision has been committed."""
        return self._manifest()[0] > 0

    def read(self) -> DataFrame:
        """Read the current rows. The returned DataFrame is valid until the next revision."""
        return self._read(list(self.days().values()))

    def revise(self, df: DataFrame, replaced_days: Iterable[date] = ()) -> None:
        """Overwrite the date partitions present in ``df``, and drop any ``replaced_days`` absent from it."""
        revision, parts = self._manifest()
        for day in replaced_days:
            parts.pop(day.isoformat(), None)
        # Use a unique name: an attempt that failed before committing its manifest may have left orphaned parts.
        part = f"revision-{revision + 1:06d}-{uuid.uuid4().hex[:12]}"
        parts.update(dict.fromkeys(self._add_parts(df, part), part))
        manifest = Location(
            self.spark, f"{self.path}/_manifests/days-{revision + 1:06d}.json"
        )
        manifest.write_text(json.dumps(parts, indent=1, sort_keys=True))
        self.archive_superseded()

    def archive_superseded(self) -> None:
        """Archive partitions and parts not referenced by the manifest, including those from interrupted revisions."""
        parts = self._manifest()[1]
        archive_path = f"{self.path}/_superseded/{uuid.uuid4().hex}"
        for date_dir in Location(self.spark, self.path).names(_DAY_PREFIX):
            current_part = parts.get(date_dir.removeprefix(_DAY_PREFIX))
            names = Location(self.spark, f"{self.path}/{date_dir}").names()
            stale = [
                name
                for name in names
                if name.startswith("part=revision-") and name != f"part={current_part}"
            ]
            for relative_path in (
                [date_dir]
                if stale == names
                else [f"{date_dir}/{name}" for name in stale]
            ):
                Location(self.spark, f"{self.path}/{relative_path}").move_to(
                    f"{archive_path}/{relative_path}"
                )

    def _manifest(self) -> tuple[int, dict[str, str]]:
        names = Location(self.spark, f"{self.path}/_manifests").names("days-")
        if not names:
            return 0, {}
        revision = int(names[-1].removeprefix("days-").removesuffix(".json"))
        return revision, json.loads(
            Location(self.spark, f"{self.path}/_manifests/{names[-1]}").read_text()
        )
