"""Column expressions composed of Spark's built-in functions. All are independent of the session time zone."""
