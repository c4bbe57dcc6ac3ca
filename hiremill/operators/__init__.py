"""Domain-agnostic operators that maintain parallelism under key skew."""
