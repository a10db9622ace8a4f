"""Output sinks. Writes are atomic and idempotent."""
