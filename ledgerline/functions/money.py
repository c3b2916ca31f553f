"""Currency codes, fixed exchange rates and cost-market rules."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import div_round, money, mul_round
from ledgerline.functions.text import col_, utrim

# Currency aliases found in exports, mapped to ISO codes.
CURRENCY_ALIASES = {"€": "EUR", "RMB": "CNY", "KC": "CZK", "ZL": "PLN", "FT": "HUF", "LEI": "RON", "KR": "SEK"}

# Yuan per euro: CNY amounts are divided by this.
CNY_PER_EUR = "7.3"

# Fixed multipliers to EUR for the other currencies.
FIXED_TO_EUR = {"USD": "0.860", "CAD": "0.6179", "CZK": "0.04133", "PLN": "0.237",
                "HUF": "0.002611", "SEK": "0.0934", "RON": "0.196"}

# Markets with their own tariff columns, and the exceptions that cost a US line as EU.
US_AS_EU_ALIAS = "DLZ-US"
US_AS_EU_WAREHOUSE_MARKERS = ("HY-DLZ-DE", "德国")


def _cny_rate() -> Decimal:
    """1 / 7.3 rounded to 8 places first, as the rate table stores it."""
    return (Decimal(1) / Decimal(CNY_PER_EUR)).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)


def fixed_rates() -> dict[str, Decimal]:
    """The fixed rate to EUR per ISO currency, at 8 places."""
    out = {"EUR": Decimal("1"), "CNY": _cny_rate()}
    out.update({k: Decimal(v) for k, v in FIXED_TO_EUR.items()})
    return out


def normalize_currency(c: Column | str) -> Column:
    """Trimmed, upper-cased currency code with aliases resolved."""
    t = F.upper(F.nullif(utrim(col_(c)), F.lit("")))
    aliases = F.create_map(*[x for k, v in CURRENCY_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(aliases, t), t)


def fixed_rate_table(spark: SparkSession) -> DataFrame:
    """The fixed rates as a small table (currency, rate decimal(18,8))."""
    return spark.createDataFrame([(k, v) for k, v in fixed_rates().items()], "currency string, rate decimal(18,8)")


def fixed_rate(currency: Column) -> Column:
    """The fixed rate of a normalised currency code as a map lookup; NULL when unknown."""
    rates = F.create_map(*[x for k, v in fixed_rates().items()
                           for x in (F.lit(k), F.lit(v).cast("decimal(18,8)"))])
    return F.try_element_at(rates, currency).cast("decimal(18,8)")


def to_eur_fixed(amount: Column, rate: Column) -> Column:
    """Amount (NULL as 0) times the rate, half-even at 6 places; NULL without a rate."""
    a = F.coalesce(amount, F.lit(0).cast("decimal(18,6)")).cast("decimal(18,6)")
    return F.when(rate.isNotNull(), mul_round(a, rate.cast("decimal(18,8)"), 6, half_even=True))


def settlement_fee_eur(fee: Column, currency: Column, fx_rate_cny: Column) -> tuple[Column, Column]:
    """A settlement fee as a positive EUR amount, and whether no rate was found.

    EUR passes through; a row rate to CNY is applied and then divided by 7.3;
    CNY (or RMB) is divided by 7.3; else a fixed rate; any other currency gives
    0 and a missing-rate flag. Half-up at 6 places.
    """
    a = F.abs(fee).cast("decimal(18,6)")
    cur = utrim(currency)
    known = F.lit(False)
    fixed = None
    for k, v in FIXED_TO_EUR.items():
        known = known | F.coalesce(cur == k, F.lit(False))
        fixed = (F.when(cur == k, mul_round(a, money(v))) if fixed is None
                 else fixed.when(cur == k, mul_round(a, money(v))))
    value = (F.when(cur == "EUR", a.cast("decimal(18,6)"))
             .when(fx_rate_cny.isNotNull(), div_round(a * fx_rate_cny.cast("decimal(18,8)"), money(CNY_PER_EUR)))
             .when(cur.isin("CNY", "RMB"), div_round(a, money(CNY_PER_EUR)))
             .otherwise(fixed.otherwise(F.lit(0).cast("decimal(18,6)"))))
    missing = ~(F.coalesce(cur.isin("EUR", "CNY", "RMB"), F.lit(False)) | fx_rate_cny.isNotNull() | known)
    return F.when(fee.isNotNull(), value.cast("decimal(18,6)")), missing


def cost_market(platform_site: Column | str, shop_alias: Column | str, warehouse_name: Column | str) -> Column:
    """Cost market of a line, which picks its tariff columns.

    US lines of the German-warehouse shop (alias, or warehouse markers) are EU;
    UK or GB is UK; US, CA, JP and AU are themselves; anything else is EU.
    """
    site = F.upper(utrim(col_(platform_site)))
    alias = utrim(col_(shop_alias))
    wh = col_(warehouse_name)
    us_as_eu = F.coalesce(alias == US_AS_EU_ALIAS, F.lit(False))
    for m in US_AS_EU_WAREHOUSE_MARKERS:
        us_as_eu = us_as_eu | F.coalesce(wh.contains(m), F.lit(False))
    return (F.when(site == "US", F.when(us_as_eu, F.lit("EU")).otherwise(F.lit("US")))
            .when(site.isin("UK", "GB"), F.lit("UK"))
            .when(site.isin("CA", "JP", "AU"), site)
            .otherwise(F.lit("EU")))
