"""Column expressions based on Spark built-in functions, independent of the session time zone."""
