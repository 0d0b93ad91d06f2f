"""Structured Streaming jobs that incrementally update feeds, keyed tables and stores."""
