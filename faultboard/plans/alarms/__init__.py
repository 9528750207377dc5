"""Alarm management: descriptions, nuisance alarms, outages and root causes."""
