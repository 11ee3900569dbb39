"""Debugging queries that expose a load's intermediate results, to trace where a row was dropped or changed.

They run the same operators as the jobs against a data directory, but stop at an intermediate stage.
"""
