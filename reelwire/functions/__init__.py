"""Column expressions and small HTML parsing helpers that have no Spark built-in equivalent."""
