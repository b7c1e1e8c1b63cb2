"""Structured Streaming versions of the order ingest and the monthly revenue report."""
