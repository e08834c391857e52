"""Skew-resistant DataFrame operators that stay balanced on hot keys."""
