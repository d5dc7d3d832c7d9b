"""Readers and writers for input tables, vendor responses, CSV files and data lake tables."""
