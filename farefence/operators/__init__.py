"""Domain-agnostic distributed operators that return exact results on skewed data."""
