"""DataFrame-to-DataFrame operators for exploring and preparing flight data."""
