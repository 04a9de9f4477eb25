"""Jobs that write datasets: ingest, sync, the daily pipeline, recovery and maintenance."""
