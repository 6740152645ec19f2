"""Generic DataFrame operators that are independent of the source feeds and tolerate heavily skewed keys."""
