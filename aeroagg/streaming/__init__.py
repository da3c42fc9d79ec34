"""Structured Streaming jobs over flight-record files as they land.

Each job reads a landing folder incrementally with the file stream source,
keeps its progress (and any running aggregate state) in a checkpoint folder,
and writes every micro-batch idempotently, so a stop and restart neither loses
nor recounts a line.
"""
