"""Part a table by whether its keys are in another, without a shuffle of the rows that aren't.

The keys are marked in a bitmap of fixed size, which every task gets. A few
other rows have their bit set by chance, so an exact join has to follow, but
only of the rows that are let through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27


def key_spot(key: str | Column) -> Column:
    """The place of a key in the bitmap."""
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def mark_keys(keys: DataFrame) -> Broadcast:
    """The bitmap of the keys in a table of one column."""
    words = (keys.select(key_spot(keys.columns[0]).alias("spot")).groupBy(F.shiftright("spot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(spot & 63 as int))")).alias("bits")).toArrow())
    marks = np.zeros(BITS >> 6, np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(marks)


def chosen_batches(batches: Iterator[pa.RecordBatch], marks: Broadcast, marked: bool) -> Iterator[pa.RecordBatch]:
    """The rows whose key is marked, or the others; the last column has the key's place in the bitmap, and is dropped."""
    for batch in batches:
        spot = batch.column(batch.num_columns - 1).to_numpy()
        found = marks.value[spot >> 6] >> (spot & 63) & 1 == 1
        yield batch.select(list(range(batch.num_columns - 1))).filter(pa.array(found == marked))


def marked_rows(rows: DataFrame, key: str, marks: Broadcast, marked: bool = True) -> DataFrame:
    """The rows whose key is marked, or the others."""
    return rows.select("*", key_spot(key).alias("_spot")).mapInArrow(lambda batches: chosen_batches(batches, marks, marked), rows.schema)
