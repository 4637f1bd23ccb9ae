"""Ready-made jobs over a folder of tables, and SQL statements of their results."""
