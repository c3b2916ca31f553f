"""Helpers for writing reference SQL (DuckDB dialect) that states what a query returns."""

from __future__ import annotations

from ledgerline.functions.text import WS_CLASS


def sql_trim(expr: str) -> str:
    """The Unicode white-space trim of :func:`ledgerline.functions.text.utrim` in SQL."""
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+\\z', '', 'g')"


def sql_clean(expr: str, width: int | None = None) -> str:
    """Trimmed, cut to ``width`` characters, blank as NULL."""
    t = sql_trim(expr)
    if width is not None:
        t = f"substring({t}, 1, {width})"
    return f"nullif({t}, '')"
