"""Structured Streaming jobs kept exact across stops and restarts."""
