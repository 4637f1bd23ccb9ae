"""Column expressions with JVM string semantics, exact means and SQL-registered functions."""
