"""Column expressions using Spark's built-in functions, shared by batch and streaming jobs."""
