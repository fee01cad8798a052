"""Column expressions and small value helpers shared by all jobs."""
