"""Structured Streaming versions of the batch loads, and live monitors for incoming rows."""
