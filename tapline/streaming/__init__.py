"""Structured Streaming jobs: incremental silver, gold, run monitor, alerts and extract."""
