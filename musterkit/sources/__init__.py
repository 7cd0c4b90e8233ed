"""Readers and writers for the passenger tables, CSV files and raw CSV lines."""
