"""Audits, reconciliation and profiling of captured, staged and stored data."""
