"""Drill-downs into the input rows and intermediate results behind the standard analyses."""
