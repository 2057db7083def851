"""Structured Streaming jobs: continuous ingest and live counters with exactly-once merges."""
