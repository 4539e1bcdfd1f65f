"""Readers for delimited text, archives, landing tables and stored tables."""
