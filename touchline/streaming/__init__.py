"""Structured Streaming jobs.

A postponed game can arrive months late and must still be processed, so no job sets a watermark. Each job
has its own checkpoint directory and resumes from it on restart.
"""
