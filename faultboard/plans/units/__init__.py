"""Unit-level jobs: test results and component genealogy."""
