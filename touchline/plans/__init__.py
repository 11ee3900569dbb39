"""Batch jobs that compose operators and write the results. Each is safe to interrupt at any point and rerun."""
