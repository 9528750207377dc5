"""Audits of the source tables and published reports."""
