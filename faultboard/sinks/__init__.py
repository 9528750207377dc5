"""Output sinks: stored tables, outboxes and the shared scratch folder."""
