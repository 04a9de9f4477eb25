"""Reports on the daily runs and the sites they run on, from the run ledger, sync requests and health probes."""
