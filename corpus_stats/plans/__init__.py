"""Query plan patterns that stay balanced under key skew."""
