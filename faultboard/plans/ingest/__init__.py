"""Jobs that load raw input and keep stored tables up to date."""
