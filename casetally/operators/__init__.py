"""DataFrame transformations that build the reports, and their shared helpers."""
