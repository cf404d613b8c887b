"""Join, window, ranking and graph operations that handle data skew while keeping results exact."""
