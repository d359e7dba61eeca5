"""Catalog tables and versioned tables."""
