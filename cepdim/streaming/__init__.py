"""Structured Streaming versions of the incremental postal jobs."""
