"""Reconcile replicas against their sources: locate mismatches, identify affected rows and total the amounts."""
