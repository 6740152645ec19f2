"""Column expressions for cleaning rules and small helpers, using only Spark built-in functions."""
