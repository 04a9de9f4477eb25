"""Replicate Parquet datasets to another site, verify the replicas, and monitor the replication jobs."""

__version__ = "0.1.0"
