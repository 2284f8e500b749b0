"""Continuous loads and live answers with Structured Streaming."""
