"""Domain-agnostic distributed primitives that are robust to key skew."""
