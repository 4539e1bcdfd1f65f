"""Batch jobs that load releases, audit them and derive analysis tables."""
