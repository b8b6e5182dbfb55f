"""Structured Streaming variants of the loads: bronze from a landing file
stream, and silver orders kept current from a stream of order versions."""
