"""Default parameters for the built-in queries, overridable per query through keyword arguments."""

from datetime import UTC, datetime

# Snapshot times of the catalogue and event exports in a data folder.
CATALOGUE_EXPORTED_AT = datetime(2025, 3, 30, tzinfo=UTC)
EVENTS_EXPORTED_AT = datetime(2025, 3, 31, tzinfo=UTC)
# Load time, used as the default for missing timestamps.
LOADED_AT = datetime(2025, 4, 2, tzinfo=UTC)
# Models are trained on events before this cutoff and evaluated on events at or after it.
TRAINING_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)

SEED = 42
