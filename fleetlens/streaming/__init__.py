"""Structured Streaming jobs: continuous ingest, compaction, daily export and monitors."""
