"""Lightweight models trained on historical ledger data.

Per-vendor and per-word parameters stay in DataFrames and are joined, never collected to the driver,
so a model can be as large as its training data.
"""
