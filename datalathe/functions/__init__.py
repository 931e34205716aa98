"""Column expressions and small per-batch helpers. Nothing here triggers a Spark job."""
