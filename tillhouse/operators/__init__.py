"""Domain-agnostic distributed operators that produce exact results on skewed data."""
