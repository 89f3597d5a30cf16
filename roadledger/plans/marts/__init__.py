"""Data marts: derived tables for downstream use."""
