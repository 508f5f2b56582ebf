"""Domain-independent distributed operators that are robust to data skew."""
