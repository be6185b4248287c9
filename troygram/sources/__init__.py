"""Readers and writers for input tables, vendor deliveries, the table store and SQL databases."""
