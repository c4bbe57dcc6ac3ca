"""Labour-market analyses over the core tables."""
