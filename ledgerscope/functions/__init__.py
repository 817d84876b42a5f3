"""Column expressions shared by operators. All are built-in Spark expressions, so they stay in codegen."""
