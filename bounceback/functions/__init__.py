"""Column expressions. All use only Spark built-in functions, so they benefit from code generation."""
