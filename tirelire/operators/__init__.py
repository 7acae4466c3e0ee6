"""DataFrame-in, DataFrame-out jobs over the collection tables."""
