"""Readers and writers at the edges of the lake: JSONL, JSON arrays, zones."""
