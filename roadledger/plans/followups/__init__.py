"""Variants of the standard analyses over distinct crashes, vehicles and people, not raw rows."""
