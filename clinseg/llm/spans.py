"""Spans of a text as strings ``kind:start:end``, joined by commas."""

from __future__ import annotations

from collections.abc import Iterable

Span = tuple[str, int, int]


def joined(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """Ordered by start, then by the place of the kind in ``kinds``; characters count from 0 and ends are exclusive."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda x: (x[1], kinds.index(x[0]), x[2])))
