"""Models trained on warehouse data. Each trains only on data available before a cutoff, so it can be backtested."""
