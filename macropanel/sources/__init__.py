"""Readers for stored tables, delivered CSV and JSON files, and config files."""
