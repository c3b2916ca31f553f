"""Text cleaning as native column expressions.

Export cells carry stray spaces of every kind (tabs, no-break and ideographic
spaces), so trimming uses an explicit class of Unicode white space rather than
``trim``, which only removes ASCII spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming: exactly the characters
# Python's ``str.isspace`` accepts (TAB..CR, FS..US, space, NEL, NBSP, OGHAM
# SPACE MARK, EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE).
WS_CODE_POINTS = (list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
                  + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
WS_CHARS = "".join(chr(c) for c in WS_CODE_POINTS)
# The same set as a regex class that both the Java and the RE2 engines read.
WS_CLASS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(col_(c), F.lit(WS_CHARS))


def clean_text(c: Column | str, width: int | None = None, empty_as: str | None = None) -> Column:
    """Trim, turn blank into NULL (or ``empty_as``), then cut to ``width`` characters."""
    t = utrim(col_(c))
    if width is not None:
        t = F.substring(t, 1, width)
    t = F.nullif(t, F.lit(""))
    if empty_as is not None:
        t = F.coalesce(t, F.lit(empty_as))
    return t


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after trimming."""
    return F.coalesce(utrim(col_(c)) == "", F.lit(True))


def not_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def normalize_id_list(c: Column | str, width: int = 128) -> Column:
    """Canonical order for comma lists of item ids.

    Trim and cut to ``width``; without an ASCII or full-width comma the trimmed
    text is kept. Otherwise the parts are split on either comma, trimmed, empty
    parts dropped, sorted by code point and joined with ','. Repeats stay.
    """
    t = F.nullif(F.substring(utrim(col_(c)), 1, width), F.lit(""))
    parts = F.filter(F.transform(F.split(t, "[,，]"), lambda p: utrim(p)), lambda p: p != "")
    joined = F.nullif(F.substring(F.array_join(F.array_sort(parts), ","), 1, width), F.lit(""))
    return F.when(t.rlike("[,，]"), joined).otherwise(t)


def combine_text(parts: list[Column], sep: str, width: int | None = None) -> Column:
    """Join the non-blank trimmed parts with ``sep``; all blank gives NULL."""
    cleaned = [F.nullif(utrim(p), F.lit("")) for p in parts]
    out = F.concat_ws(sep, *cleaned)
    if width is not None:
        out = F.substring(out, 1, width)
    return F.nullif(out, F.lit(""))


def labelled(header: str, c: Column | str) -> Column:
    """``header:value`` for a non-blank value, else NULL."""
    v = F.nullif(utrim(col_(c)), F.lit(""))
    return F.when(v.isNotNull(), F.concat(F.lit(header + ":"), v))


def split_warehouse_label(c: Column | str) -> tuple[Column, Column]:
    """Split ``[CODE] name`` into (name, code).

    A label without brackets is the name and has no code; an empty rest makes
    the name equal the code.
    """
    t = F.nullif(utrim(col_(c)), F.lit(""))
    bracketed = t.startswith("[") & (F.locate("]", t) > 0)
    code = utrim(F.regexp_extract(t, r"^\[([^\]]*)\]", 1))
    rest = F.nullif(utrim(F.regexp_extract(t, r"(?s)^\[[^\]]*\](.*)$", 1)), F.lit(""))
    name = F.when(bracketed, F.coalesce(rest, code)).otherwise(t)
    code = F.when(bracketed, code)
    return name, code


def cut_before(c: Column, token: str) -> Column:
    """Text before the first ``token`` (case-sensitive); the whole text without it."""
    return F.substring_index(c, token, 1)
