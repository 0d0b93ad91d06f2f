"""Jobs that modify or validate a store: sync, refresh, compact, verify and replicate."""
