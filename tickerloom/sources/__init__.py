"""Data sources: input tables, and readers that parse raw files, API responses and documents into typed rows."""
