"""Named queries on support tickets."""
