"""DataFrame-to-DataFrame operators, grouped by kind of work."""
