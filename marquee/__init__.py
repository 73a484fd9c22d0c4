"""Spark jobs that turn messy movie listings into a clean, searchable catalog."""
