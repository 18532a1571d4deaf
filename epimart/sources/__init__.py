"""Readers and writers for input tables, CSV files, the raw archive, stored tables and databases."""
