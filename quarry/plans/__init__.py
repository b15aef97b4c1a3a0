"""Named queries and whole jobs, one module per domain."""
