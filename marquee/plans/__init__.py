"""Composed jobs: cleaning listings, loading the catalog and table-level reports."""
