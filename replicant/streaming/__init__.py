"""Structured Streaming jobs: replication, dead-letter streams and live monitors."""
