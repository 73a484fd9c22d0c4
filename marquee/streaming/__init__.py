"""Streaming jobs: refreshing the catalog, auditing drops and answering requests as they arrive."""
