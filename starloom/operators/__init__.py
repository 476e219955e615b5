"""Reusable DataFrame operators: surrogate keys, type-2 merges, lookups and checks."""
