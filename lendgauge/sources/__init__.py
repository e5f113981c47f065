"""Read input tables and persist results. Paths may be on any file system that Spark can access."""
