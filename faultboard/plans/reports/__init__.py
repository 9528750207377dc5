"""Fault digest jobs: single runs, historical backfills, text tables and chat messages."""
