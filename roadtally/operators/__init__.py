"""DataFrame → DataFrame operators over accidents, summaries and boundaries."""
