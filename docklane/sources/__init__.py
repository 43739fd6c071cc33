"""Readers that parse landed archives, CSV files and JSON responses into raw rows."""
