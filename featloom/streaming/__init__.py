"""Structured Streaming versions of running per-key results."""
