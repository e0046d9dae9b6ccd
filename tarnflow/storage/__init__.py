"""Read, write and overwrite path-based tables on any Hadoop-compatible file system."""
