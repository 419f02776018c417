"""Structured Streaming consumers of the web-events message stream."""
