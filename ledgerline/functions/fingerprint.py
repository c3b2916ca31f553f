"""Content fingerprints that identify a row across re-exports.

The fingerprint is the lower-case hex SHA-256 of a compact JSON object whose
keys are sorted by name, non-ASCII text written as UTF-8, blank text as null,
decimals as plain strings without trailing zeros and times as
``YYYY-MM-DD HH:MM:SS``. It is computed with ``to_json`` and ``sha2`` inside
the JVM; the only adjustment is lower-casing the hex digits of control
character escapes, which the JSON writer emits in upper case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import col_, utrim

# A \u00XY escape (not preceded by an escaped backslash) whose last digit is a letter.
_UPPER_ESCAPE = r"(?<!\\)((?:\\\\)*\\u00[01])([A-F])"


def hash_text(c: Column | str, width: int | None = None) -> Column:
    """Text as it enters a fingerprint: trimmed, cut, blank as null."""
    t = utrim(col_(c))
    if width is not None:
        t = F.substring(t, 1, width)
    return F.nullif(t, F.lit(""))


def hash_decimal(c: Column | str) -> Column:
    """A decimal in plain notation without trailing zeros ('12.5', '100', '0')."""
    s = col_(c).cast("string")
    return F.regexp_replace(s, r"(?:(\.\d*?[1-9])|\.)0*$", "$1")


def hash_timestamp(c: Column | str) -> Column:
    """The time as stored, to the second; a time without zone doesn't depend on the session's."""
    return F.substring(col_(c).cast("string"), 1, 19)


def fingerprint(fields: dict[str, Column]) -> Column:
    """SHA-256 of the sorted compact JSON of already-normalised fields."""
    return _digest(_json(fields))


def _json(fields: dict[str, Column]) -> Column:
    names = sorted(fields)
    return F.to_json(F.struct(*[fields[n].alias(n) for n in names]), {"ignoreNullFields": "false"})


def _digest(js: Column) -> Column:
    fixed = js
    for letter in "ABCDEF":
        fixed = F.regexp_replace(fixed, _UPPER_ESCAPE.replace("[A-F]", letter), "$1" + letter.lower())
    return F.sha2(F.when(js.contains("\\u00"), fixed).otherwise(js), 256)


def add_fingerprint(df: DataFrame, name: str, fields: dict[str, Column]) -> DataFrame:
    """``df`` with a fingerprint column.

    The JSON text is its own projection, referenced three times by the next
    one, so the optimizer keeps it computed once per row instead of inlining
    it into every reference.
    """
    tmp = "_fingerprint_json"
    return df.withColumn(tmp, _json(fields)).withColumn(name, _digest(F.col(tmp))).drop(tmp)
