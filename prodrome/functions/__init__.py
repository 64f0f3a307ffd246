"""Column expressions built from native Spark functions, for use in both batch and streaming queries."""
