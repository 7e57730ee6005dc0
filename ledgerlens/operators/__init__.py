"""DataFrame operators: cleaning, features, ranking, reports, profiling, checks and clustering."""
