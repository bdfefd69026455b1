"""The reports, data checks and approximate summaries, and the catalog of runnable queries."""
