"""Readers and writers: landed tables, CSV extracts and the provider fetch."""
