"""General-purpose utilities for handling data skew in joins, ordering and graph algorithms."""
