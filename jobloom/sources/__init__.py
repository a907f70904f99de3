"""Read input tables and publish results on any Hadoop-compatible file system."""
