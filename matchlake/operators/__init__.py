"""Reusable DataFrame operators: merges, skew-safe sequences and graph iterations."""
