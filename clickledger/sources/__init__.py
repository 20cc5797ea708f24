"""Event sources: topics, CSV files and stored tables."""
