"""Fault counts at the grains used by reports and dashboards."""
