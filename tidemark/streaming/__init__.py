"""Structured Streaming forms of the jobs: archive replay, micro-batch state and stream jobs."""
