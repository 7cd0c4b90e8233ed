"""Column expression helpers. None of them trigger a Spark job."""
