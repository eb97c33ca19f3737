"""Sinks: the Parquet sales target with staged publishes, and file writers."""
