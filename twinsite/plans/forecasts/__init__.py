"""Lightweight models trained on the run ledger: write duration, failure risk, dataset growth and ingest anomalies.

Each model is fitted in closed form using grouped aggregations. Training therefore takes a small, fixed
number of passes regardless of ledger size, and the fitted models are human-readable tables.
"""
