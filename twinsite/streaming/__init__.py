"""Streaming replication and monitoring over directories of incoming Parquet files.

A disaster-recovery replica must not drop late-arriving rows, so these streams use no watermarks. Results
are updated instead, and are independent of arrival order, micro-batch boundaries and restarts.
"""
