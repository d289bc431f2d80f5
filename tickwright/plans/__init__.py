"""Query plan building blocks that preserve parallelism under key skew."""
