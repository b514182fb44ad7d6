"""Structured Streaming jobs: continuous extracts and incrementally kept reports."""
