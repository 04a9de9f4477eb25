"""Data lineage: job dependencies, replica provenance and transaction version history."""
