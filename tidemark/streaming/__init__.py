"""Structured Streaming jobs that fold micro-batches into state in shared storage."""
