"""Structured Streaming forms of the payment-event jobs."""
