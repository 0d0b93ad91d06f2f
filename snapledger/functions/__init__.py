"""Column expressions for hashing, naming, timestamps and log parsing, using only Spark built-ins."""
