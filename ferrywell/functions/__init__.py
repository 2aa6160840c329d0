"""Column expressions shared by the operators. All are native Spark SQL
expressions: they stay inside whole-stage code generation and need no UDF."""
