"""General-purpose DataFrame operators that stay exact and evenly partitioned under key skew."""
