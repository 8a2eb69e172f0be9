"""Structured Streaming jobs over arriving transactions, blocks and deliveries."""
