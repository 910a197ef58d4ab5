"""Column expressions for shop data, implemented with built-in Spark functions only."""
