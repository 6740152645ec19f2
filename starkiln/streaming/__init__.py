"""Structured Streaming jobs that keep the warehouse up to date.

Corrections can arrive arbitrarily late, so no watermark is used to drop data. Unbounded state is stored in
the partitioned tables rather than in executor memory.
"""
