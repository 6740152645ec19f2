"""The pipeline's rules, joins and windows as standalone steps, for tracing the lineage of star schema values."""
