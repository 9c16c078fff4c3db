"""DataFrame -> DataFrame operators: cleaning, aggregation, windows, checks, merges."""
