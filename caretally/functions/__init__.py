"""Column expressions. All use built-in Spark functions, so they run within Spark's generated code."""
