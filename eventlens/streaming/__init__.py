"""Streaming forms of the jobs (Structured Streaming)."""
