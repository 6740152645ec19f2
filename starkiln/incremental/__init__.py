"""Incremental loads: upserts into existing tables, stable surrogate keys and version histories."""
