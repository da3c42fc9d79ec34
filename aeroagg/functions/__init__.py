"""Column expressions shared by all jobs (tokenizing, strict integer parsing, line status)."""
