"""Column expressions, plus a few scalar Python UDFs for logic with no Spark built-in."""
