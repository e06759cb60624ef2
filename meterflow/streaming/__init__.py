"""Structured Streaming versions of the metering, screening and ownership jobs."""
