"""Loading sheet rows into an effective-dated table, valid on [effective_date, expired_date).

A load on date ``as_of`` compares each incoming row with the open row of its
key. An equal row is left alone; a changed one closes the open row at
``as_of`` and opens a new one from ``as_of``; a new key opens a row. Rows of
keys missing from the sheet stay open. Loading the same sheet twice on the
same date changes nothing.

The comparison is one join of the open rows with the incoming rows on the
natural key (both are one row per key), so it shuffles each side once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.topone import keep_one_per_key

OUTCOMES = ("unchanged", "changed", "new")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def load_dated(state: DataFrame | None, incoming: DataFrame, key: Sequence[str], values: Sequence[str],
               as_of: dt.date, order: Sequence[str]) -> DataFrame:
    """The dated table after loading ``incoming`` on ``as_of``, with a ``load_outcome`` per row.

    ``incoming`` may repeat a key: the last row in ``order`` counts. State rows
    get ``load_outcome`` ``closed`` when this load ended them and ``kept``
    otherwise; loaded rows get ``new``, ``changed`` or ``unchanged`` (an
    unchanged key keeps its stored row).
    """
    day = F.lit(as_of).cast("date")
    inc = keep_one_per_key(incoming.select(*key, *values, *[c for c in order if c not in (*key, *values)]),
                           list(key), list(order), keep="last").select(*key, *values)
    if state is None:
        return inc.select(*key, *values, day.alias("effective_date"), F.lit(None).cast("date").alias("expired_date"),
                          F.lit("new").alias("load_outcome"))
    is_open = F.col("expired_date").isNull() | (F.col("expired_date") > day)
    st = state.select(*key, *values, "effective_date", "expired_date")
    opened = st.where(is_open & (F.col("effective_date") <= day))
    others = st.where(~(is_open & (F.col("effective_date") <= day)))
    o = opened.select(*[F.col(c).alias("o_" + c) for c in opened.columns], F.lit(True).alias("_o"))
    i = inc.select(*[F.col(c).alias("i_" + c) for c in inc.columns], F.lit(True).alias("_i"))
    cond = None
    for k in key:
        c = F.col("o_" + k).eqNullSafe(F.col("i_" + k))
        cond = c if cond is None else cond & c
    j = o.join(i, cond, "full_outer")
    same = F.lit(True)
    for v in values:
        same = same & _same(F.col("o_" + v), F.col("i_" + v))
    has_o, has_i = F.coalesce(F.col("_o"), F.lit(False)), F.coalesce(F.col("_i"), F.lit(False))
    j = j.withColumn("_kind", F.when(has_o & has_i & same, "unchanged").when(has_o & has_i, "changed")
                     .when(has_i, "new").otherwise("kept"))
    stored = j.where(has_o).select(
        *[F.col("o_" + c).alias(c) for c in (*key, *values, "effective_date")],
        F.when(F.col("_kind") == "changed", day).otherwise(F.col("o_expired_date")).alias("expired_date"),
        F.when(F.col("_kind") == "changed", "closed").when(F.col("_kind") == "unchanged", "unchanged")
        .otherwise("kept").alias("load_outcome"))
    loaded = j.where(F.col("_kind").isin("changed", "new")).select(
        *[F.col("i_" + c).alias(c) for c in (*key, *values)], day.alias("effective_date"),
        F.lit(None).cast("date").alias("expired_date"), F.col("_kind").alias("load_outcome"))
    return stored.unionByName(loaded).unionByName(others.withColumn("load_outcome", F.lit("kept")))
