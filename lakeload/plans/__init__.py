"""Whole jobs: the migration plan and the runnable jobs over source tables."""
