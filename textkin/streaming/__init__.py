"""Structured Streaming consumers that can stop and resume at any time."""
