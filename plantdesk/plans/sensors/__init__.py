"""Named queries on plant sensors."""
