"""Readers for flight-record text, stored averages and archive tables, and the report writers."""
