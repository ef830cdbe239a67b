"""Column expressions built from native Spark functions, with no Python UDFs."""
