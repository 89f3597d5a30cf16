"""Approximate aggregations using mergeable sketches, which shuffle kilobytes instead of rows."""
