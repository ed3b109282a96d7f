"""Reusable DataFrame transformations. They do not read source data or write output."""
