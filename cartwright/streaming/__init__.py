"""Structured Streaming jobs over landed order and product deliveries."""
