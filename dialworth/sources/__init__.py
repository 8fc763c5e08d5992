"""Readers and writers for tables, CSV exports, JSON records, scratch data and published results."""
