"""Guarded merges of a batch into a stored table.

Stored tables are immutable Parquet, so a merge returns the new state of the
table as a DataFrame; the caller writes it to a new path. Every merge is
idempotent: merging the same batch twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.topone import keep_one_per_key

_PRESENT = "_src_present"


def merge_upsert(target: DataFrame | None, source: DataFrame, key: Sequence[str],
                 order: Sequence[Column | str] | None = None, null_safe: bool = False,
                 guard: Column | None = None, guarded: Sequence[str] | None = None,
                 always: Sequence[str] = (), keep_newer: bool = False) -> DataFrame:
    """Insert new keys and overwrite supplied columns of existing ones.

    * Within the batch the last row per key in ``order`` wins.
    * Every supplied column is overwritten, NULLs included; target columns the
      batch does not supply survive. Nothing is deleted.
    * ``guard`` is a predicate on the target row (columns prefixed ``t_``);
      where it holds, the ``guarded`` columns (default: every supplied column
      except ``always``) keep the target's value.
    * With ``keep_newer`` a stored row stays as it is where it comes after the
      batch's row in ``order`` (column names, stored in the target too), so
      that replaying an older batch doesn't undo a correction.
    """
    if order is not None:
        source = keep_one_per_key(source, key, order, keep="last")
    if target is None:
        return source
    s = source.withColumn(_PRESENT, F.lit(True))
    t = target.select(*[F.col(c).alias("t_" + c) for c in target.columns])
    s = s.select(*[F.col(c).alias("s_" + c) for c in s.columns])
    cond = None
    for k in key:
        c = F.col("t_" + k).eqNullSafe(F.col("s_" + k)) if null_safe else (F.col("t_" + k) == F.col("s_" + k))
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    present = F.coalesce(F.col("s_" + _PRESENT), F.lit(False))
    if keep_newer:
        at = [F.struct(*[F.col(side + c) for c in order]) for side in ("s_", "t_")]
        present = present & F.coalesce(at[0] >= at[1], F.lit(True))
    protect = F.coalesce(guard, F.lit(False)) if guard is not None else F.lit(False)
    guarded_set = set(guarded) if guarded is not None else {c for c in source.columns if c not in always}
    out = []
    for c in dict.fromkeys(list(target.columns) + list(source.columns)):
        in_t, in_s = c in target.columns, c in source.columns
        if c in key:
            out.append(F.coalesce(F.col("s_" + c), F.col("t_" + c)).alias(c)
                       if not null_safe else
                       F.when(F.col("s_" + _PRESENT), F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c))
        elif in_t and in_s:
            take_source = present & ~protect if c in guarded_set else present
            out.append(F.when(take_source, F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c))
        elif in_t:
            out.append(F.col("t_" + c).alias(c))
        else:
            out.append(F.col("s_" + c).alias(c))
    return j.select(*out)


def merge_insert_new(target: DataFrame | None, source: DataFrame, key: Sequence[str],
                     order: Sequence[Column | str]) -> DataFrame:
    """Insert batch rows whose key is not stored yet; the first row per key wins.

    Where a table has several unique keys and one is contained in another, the
    smaller key decides alone, so callers pass that one.
    """
    first = keep_one_per_key(source, key, order, keep="first")
    if target is None:
        return first
    stored = target.select(*[F.col(k).alias("t_" + k) for k in key])
    known = reduce(and_, [F.col(k).eqNullSafe(F.col("t_" + k)) for k in key])  # a NULL in a key is a value like others
    new = first.join(stored, known, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def merge_changed(target: DataFrame, changes: DataFrame, key: Sequence[str],
                  compare: dict[str, str]) -> DataFrame:
    """Update existing rows only where a value differs; adds a ``changed`` flag.

    ``compare`` maps each updated column to its kind: ``'amount'`` compares with
    NULL as 0, ``'text'`` with NULL as '' after trimming, ``'exact'`` NULL-safe.
    Keys absent from ``target`` are ignored (never inserted); rows without a
    change keep every value.
    """
    c = changes.select(*key, *[F.col(k).alias("n_" + k) for k in compare], F.lit(True).alias("_matched"))
    j = target.join(c, list(key), "left")
    any_diff = F.lit(False)
    for col, kind in compare.items():
        any_diff = any_diff | F.coalesce(differs(F.col(col), F.col("n_" + col), kind), F.lit(False))
    changed = F.coalesce(F.col("_matched"), F.lit(False)) & any_diff
    out = [F.when(changed, F.col("n_" + c_)).otherwise(F.col(c_)).alias(c_) if c_ in compare else F.col(c_)
           for c_ in target.columns]
    return j.select(*out, changed.alias("changed"))


def differs(old: Column, new: Column, kind: str) -> Column:
    """Whether an update changes a value, with the comparison rules of :func:`merge_changed`."""
    if kind == "amount":
        return F.coalesce(old.cast("decimal(38,10)"), F.lit(0)) != F.coalesce(new.cast("decimal(38,10)"), F.lit(0))
    if kind == "text":
        return F.coalesce(F.trim(old), F.lit("")) != F.coalesce(F.trim(new), F.lit(""))
    return ~old.eqNullSafe(new)


def preview_changes(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The cells a step would change: one row per key and differing column.

    Values are compared NULL-safe and reported as text. Nothing is written.
    """
    b = before.select(key, *[F.col(c).alias("b_" + c) for c in columns])
    a = after.select(key, *[F.col(c).alias("a_" + c) for c in columns])
    j = b.join(a, key, "inner")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col("b_" + c).cast("string").alias("old_value"),
                 F.col("a_" + c).cast("string").alias("new_value"),
                 (~F.col("b_" + c).eqNullSafe(F.col("a_" + c))).alias("_diff"))
        for c in columns])
    return (j.select(key, F.inline(cells))
            .where("_diff").drop("_diff"))
