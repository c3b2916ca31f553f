"""Top-1 per key, the shape behind every first-wins and last-wins rule.

``groupBy(key).agg(max_by(struct(row), struct(order)))`` is used instead of a
``row_number`` window: it is a declarative aggregate, so Spark combines it
map-side before the shuffle and a key holding a large share of the rows is
reduced in every map task instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(xs: Sequence[Column | str]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def keep_one_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str],
                     keep: str = "last") -> DataFrame:
    """One whole row per ``key``: the last (or first) in ``order``.

    ``order`` must make rows unique within a key (carry a row id), so the pick
    never depends on how the data was partitioned.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    row = F.struct(*[F.col(c) for c in df.columns])
    ordering = F.struct(*_cols(order))
    pick = F.max_by(row, ordering) if keep == "last" else F.min_by(row, ordering)
    return df.groupBy(*key).agg(pick.alias("_picked")).select("_picked.*")


def pick_per_key(df: DataFrame, key: Sequence[str], value: Column, order: Column,
                 keep: str = "last", name: str = "picked") -> DataFrame:
    """Like :func:`keep_one_per_key`, but returns ``key`` plus one picked value."""
    pick = F.max_by(value, order) if keep == "last" else F.min_by(value, order)
    return df.groupBy(*key).agg(pick.alias(name))
