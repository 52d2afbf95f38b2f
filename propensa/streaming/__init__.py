"""Structured Streaming jobs that update campaign tables as data arrives."""
