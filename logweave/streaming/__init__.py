"""Micro-batch runners, stream sources and sinks, and the streaming jobs."""
