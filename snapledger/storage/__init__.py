"""Storage layer: plain Parquet and JSON folders on any Hadoop-compatible file system."""
