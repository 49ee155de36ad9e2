"""Readers and writers for input tables, stored results, CSV feature files and published lookups."""
