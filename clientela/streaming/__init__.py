"""Structured Streaming versions of the order-feed and document jobs."""
