"""Structured Streaming jobs: feed ingest into staging, streaming scores, monitors and publishing."""
