"""Fault rankings and trends over time."""
