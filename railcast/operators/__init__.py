"""Reusable DataFrame operators: latest-per-key, runs of equal values, as-of lookups."""
