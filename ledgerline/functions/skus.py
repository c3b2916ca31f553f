"""SKU rules: seller SKU cleaning, resale SKUs, listing SKUs, settlement join keys and affixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import col_, cut_before, utrim

RESALE_MARKER = "amzn.gr."       # marks a resold (re-graded) marketplace SKU, any case
RESALE_PREFIX = "amzn.gr"        # the same marker without its dot, as a prefix
STRICT_TAIL = "BCFBAFL"          # a seller-SKU tail the strict level removes
RETURN_SKU_PREFIX = "900008-"    # warehouse prefix of relisted return SKUs
NO_WARRANTY_SUFFIX = "-NW"       # tariff sheet suffix, any case


def _after_last_marker(t: Column) -> Column:
    return F.regexp_replace(t, r"(?is)^.*amzn\.gr\.", "")


def _cut_dash_underscore(t: Column) -> Column:
    return cut_before(cut_before(t, "-"), "_")


def has_marker(t: Column) -> Column:
    return F.lower(t).contains(RESALE_MARKER)


def clean_seller_sku(c: Column | str, level: str = "loose") -> Column:
    """Marketplace seller SKU to the warehouse-facing SKU.

    With the ``amzn.gr.`` marker: the text after its last occurrence, cut at
    '-' then '_'. Otherwise ``loose`` only cuts a SKU starting with
    ``amzn.gr`` and leaves the rest alone; ``strict`` cuts at '#' then at
    ``BCFBAFL``. Blank gives NULL.
    """
    if level not in ("loose", "strict"):
        raise ValueError(f"unknown cleaning level: {level!r}")
    t = F.nullif(utrim(col_(c)), F.lit(""))
    marked = _cut_dash_underscore(_after_last_marker(t))
    if level == "loose":
        other = F.when(F.lower(t).startswith(RESALE_PREFIX), _cut_dash_underscore(t)).otherwise(t)
    else:
        other = cut_before(cut_before(t, "#"), STRICT_TAIL)
    return F.when(has_marker(t), marked).otherwise(other)


def resale_sku(c: Column) -> Column:
    """Product SKU of a resale line: cut at '#', then the marker rule or the strict tail."""
    t = cut_before(c, "#")
    return F.when(has_marker(t), _cut_dash_underscore(_after_last_marker(t))).otherwise(
        cut_before(t, STRICT_TAIL))


def extract_resale_skus(warehouse_sku: Column | str, platform_sku: Column | str) -> tuple[Column, Column]:
    """(product_sku, platform_sku_clean) for profit rows.

    Only lines whose warehouse SKU starts with ``AMZN.GR`` (any case) are
    cleaned; both SKUs are trimmed and blank gives NULL.
    """
    wh = F.nullif(utrim(col_(warehouse_sku)), F.lit(""))
    ps = F.nullif(utrim(col_(platform_sku)), F.lit(""))
    resale = F.coalesce(F.lower(wh).startswith(RESALE_PREFIX), F.lit(False))
    prod = F.when(resale, resale_sku(wh)).otherwise(wh)
    plat = F.when(resale, resale_sku(ps)).otherwise(ps)
    return F.nullif(prod, F.lit("")), F.nullif(plat, F.lit(""))


def canonical_listing_sku(c: Column | str) -> Column:
    """Listing SKU to the canonical seller SKU of mappings.

    The text before the first ASCII comma, trimmed, minus one trailing run of
    white space, '-' and digits; '+' is kept.
    """
    t = F.nullif(utrim(col_(c)), F.lit(""))
    first = utrim(F.substring_index(t, ",", 1))
    return F.nullif(F.regexp_replace(first, r"(?U)\s+-\d+$", ""), F.lit(""))


def settlement_order_key(c: Column | str) -> Column:
    """Order id up to, not including, its third '-'."""
    return F.substring_index(col_(c), "-", 3)


def settlement_sku_key(seller_sku: Column | str) -> Column:
    """SKU join key of a settlement row.

    The loose-cleaned SKU, lower-cased (NULL as ''), then the marker rule, or
    a cut at '#' and at upper-case ``BCFBAFL`` (which never occurs after
    lower-casing, so that cut is kept only for fidelity).
    """
    low = F.coalesce(F.lower(clean_seller_sku(seller_sku, "loose")), F.lit(""))
    return F.when(low.contains(RESALE_MARKER), _cut_dash_underscore(_after_last_marker(low))).otherwise(
        cut_before(cut_before(low, "#"), STRICT_TAIL))


def profit_sku_key(platform_sku: Column | str) -> Column:
    """The same key computed on a profit line's platform SKU."""
    low = F.coalesce(F.lower(F.nullif(utrim(col_(platform_sku)), F.lit(""))), F.lit(""))
    return F.when(low.contains(RESALE_MARKER), _cut_dash_underscore(_after_last_marker(low))).otherwise(
        cut_before(cut_before(low, "#"), STRICT_TAIL))


def return_product_sku(c: Column | str) -> Column:
    """Text after a leading ``900008-``; NULL without that prefix."""
    t = F.nullif(utrim(col_(c)), F.lit(""))
    return F.when(t.startswith(RETURN_SKU_PREFIX), F.substring(t, len(RETURN_SKU_PREFIX) + 1, 1 << 30))


def tariff_key(c: Column | str) -> Column:
    """Trimmed SKU with one final ``-NW`` removed in any case; blank gives NULL."""
    t = F.nullif(utrim(col_(c)), F.lit(""))
    return F.nullif(F.regexp_replace(t, r"(?i)-NW\z", ""), F.lit(""))
