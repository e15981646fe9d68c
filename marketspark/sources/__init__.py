"""Data sources and sinks: schemas, Parquet and CSV inputs, and persisted tables."""
