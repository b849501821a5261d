"""Column functions: cleaning, parsing and matching expressions built from Spark built-ins."""
