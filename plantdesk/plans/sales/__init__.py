"""Named queries on orders and sales."""
