"""Readers and writers for input tables, HTML, page files and the store."""
