"""Column functions: time buckets and typed JSON payload fields."""
