"""Structured Streaming forms of the payment-state, dedup and monitoring jobs."""
