"""Descriptive statistics on casualties, contributing factors, vehicles and drivers."""
