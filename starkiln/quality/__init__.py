"""Data quality checks that run on every load, and diagnostic reports on the source feeds."""
