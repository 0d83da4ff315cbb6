"""Column expressions for parsing and cleaning scalar values, using only built-in Spark functions."""
