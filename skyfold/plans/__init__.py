"""End-to-end jobs and table-level query entry points."""
