"""Spark pipelines for passenger data, from raw CSV ingestion to survival model evaluation."""

__version__ = "0.1.0"
