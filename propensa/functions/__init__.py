"""Column expressions and calendar helpers. Nothing here triggers a Spark job."""
