"""DataFrame-to-DataFrame operators of the extracts, reports and analytics."""
