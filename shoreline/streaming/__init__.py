"""Structured Streaming jobs fed by files arriving in the raw zone."""
