"""Small helpers shared by the tests."""

from __future__ import annotations

from collections import Counter


def bag(rows) -> Counter:
    """Rows as a multiset of plain tuples."""
    return Counter(tuple(r) for r in rows)
