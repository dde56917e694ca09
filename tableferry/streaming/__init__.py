"""Continuous loading and monitoring with Structured Streaming."""
