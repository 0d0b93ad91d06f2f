"""Readers for source databases, record tables, and stored tables replayed as streams."""
