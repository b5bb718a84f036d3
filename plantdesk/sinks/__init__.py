"""Output sinks. All writes are idempotent, so retrying after a failure does not duplicate rows."""
