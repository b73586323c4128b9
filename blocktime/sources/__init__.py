"""Readers for tables, databases, ZIP archives, CSV and JSON files."""
