"""Parquet table writers and the commit log that makes jobs safe to restart."""
