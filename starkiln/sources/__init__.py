"""Readers and writers for CSV feeds, typed extracts, scratch space and the stored warehouse tables."""
