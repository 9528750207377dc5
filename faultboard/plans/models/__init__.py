"""Models trained on the plant tables."""
