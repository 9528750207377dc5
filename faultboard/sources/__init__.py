"""Schemas, readers and shared views for the plant's source tables."""
