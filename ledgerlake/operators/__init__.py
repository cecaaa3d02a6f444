"""Reusable DataFrame operators: keep-first/latest, global rank, the position fold, keyed upserts."""
