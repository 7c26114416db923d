"""Structured Streaming jobs that incrementally update stored tables as files and updates arrive.

State is kept in tables rather than in watermarked state stores. Late messages can therefore always be
counted and deduplicated, and the hot key (one account that sends a large share of all updates) is
aggregated in parallel instead of being routed to a single state partition.
"""
