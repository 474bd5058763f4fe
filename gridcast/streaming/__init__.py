"""Structured Streaming jobs: the prediction ledger kept current from pick
updates, and prediction requests answered as they arrive."""
