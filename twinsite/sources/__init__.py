"""Data sources and sinks: declared tables, Parquet datasets, dataset versions and the synthetic data generator."""
