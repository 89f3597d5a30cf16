"""Fixtures, synthetic tables and pure-Python reference implementations of the jobs."""
